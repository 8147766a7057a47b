-- uses: located_persons, covered_census
WITH surveyed AS (
    SELECT anio, entidad, cohort, sum(factor) AS population, weighted_avg(attends, factor) AS survey_rate
    FROM located_persons
    WHERE anio IN (2018, 2024) AND entidad IS NOT NULL AND cohort IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT entidad, cohort, sum(factor) AS population, weighted_avg(if(asisten = 1, 1, 0), factor) AS census_rate
    FROM covered_census
    WHERE factor > 0 AND cohort IS NOT NULL
    GROUP BY ALL
),
cells AS (SELECT entidad, cohort FROM surveyed UNION SELECT entidad, cohort FROM counted)
SELECT anio, entidad, cohort, ifnull(s.population, 0) AS survey_population,
       ifnull(c.population, 0) AS census_population,
       survey_population / c.population AS population_ratio, survey_rate, census_rate,
       survey_rate - census_rate AS rate_gap
FROM (SELECT unnest([2018, 2024]) AS anio, * FROM cells)
LEFT JOIN surveyed s USING (anio, entidad, cohort)
LEFT JOIN counted c USING (entidad, cohort)
