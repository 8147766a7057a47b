-- uses: household_income_per_capita, weighted_persons
SELECT anio, cohort, decile, count(*) AS persons, sum(factor) AS population,
       weighted_avg(income, factor) AS mean_income, weighted_avg(attends, factor) AS rate
FROM (
    SELECT folioviv, foliohog, anio, income,
           (1 + floor(10 * ifnull(sum(factor) OVER poorer, 0) / sum(factor) OVER (PARTITION BY anio)))::INT AS decile
    FROM (SELECT *, round(ingreso_pc_sin_jovenes, 6) AS income FROM household_income_per_capita)
    JOIN hogares USING (folioviv, foliohog, anio)
    WHERE factor > 0
    WINDOW poorer AS (PARTITION BY anio ORDER BY income RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
JOIN weighted_persons USING (folioviv, foliohog, anio)
WHERE cohort IS NOT NULL
GROUP BY ALL
