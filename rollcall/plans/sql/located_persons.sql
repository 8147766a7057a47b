-- uses: weighted_persons, household_geography
SELECT p.*, entidad, region, ambito, est_dis, upm, tiene_internet
FROM weighted_persons p JOIN household_geography USING (folioviv, foliohog, anio)
