-- uses: located_persons
SELECT *, rate_2024 - rate_2018 AS rate_change,
       CASE WHEN rate_2024 - rate_2018 IS NOT NULL THEN rank() OVER (
           PARTITION BY cohort ORDER BY round(rate_2024 - rate_2018, 9) DESC NULLS LAST) END::INT AS gain_rank
FROM (
    SELECT entidad, cohort, count(*) FILTER (anio = 2018) AS persons_2018,
           count(*) FILTER (anio = 2024) AS persons_2024,
           sum(attends * factor) FILTER (anio = 2018) / sum(factor) FILTER (anio = 2018) AS rate_2018,
           sum(attends * factor) FILTER (anio = 2024) / sum(factor) FILTER (anio = 2024) AS rate_2024
    FROM located_persons
    WHERE anio IN (2018, 2024) AND entidad IS NOT NULL AND cohort IS NOT NULL
    GROUP BY ALL
)
