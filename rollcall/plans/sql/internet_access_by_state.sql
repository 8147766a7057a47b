-- uses: household_geography, internet_by_year
SELECT anio, entidad, ambito, count(*) AS households, sum(factor) AS weight_sum,
       weighted_avg(ifnull(same_year, 0), factor) AS same_year_rate,
       weighted_avg(tiene_internet, factor) AS any_year_rate
FROM household_geography LEFT JOIN internet_by_year USING (folioviv, foliohog, anio)
WHERE factor > 0
GROUP BY ALL
