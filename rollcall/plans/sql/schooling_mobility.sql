-- uses: weighted_persons, person_base, household_schooling
SELECT *, population / sum(population) OVER (PARTITION BY anio, escolaridad_padres) AS share
FROM (
    SELECT anio, greatest(escolaridad_jefe, escolaridad_conyuge, 0) AS escolaridad_padres, escolaridad_num,
           count(*) AS persons, sum(factor) AS population, weighted_avg(attends, factor) AS still_attending
    FROM weighted_persons p
    JOIN person_base USING (folioviv, foliohog, numren, anio)
    JOIN household_schooling USING (folioviv, foliohog, anio)
    WHERE cohort = '18-24' AND p.parentesco BETWEEN 301 AND 304
    GROUP BY ALL
)
