-- uses: located_persons, household_income_per_capita, peer_wages
SELECT anio, cohort,
       CASE WHEN wage IS NULL THEN 'no_peer_wage'
            WHEN resources < 0.005 THEN 'no_resources'
            WHEN round(wage / resources, 9) < 0.1 THEN 'low'
            WHEN round(wage / resources, 9) < 0.25 THEN 'medium'
            WHEN round(wage / resources, 9) < 0.5 THEN 'high'
            ELSE 'very_high' END AS burden,
       count(*) AS persons, sum(factor) AS population, sum(wage * factor) / sum(factor) AS mean_forgone_wage,
       weighted_avg(resources, factor) AS mean_resources, weighted_avg(attends, factor) AS rate
FROM (
    SELECT *, if(cohort = '15-17', salario_secundaria_15_17, salario_prepa_18_24) AS wage,
           ingreso_pc_sin_jovenes * members AS resources
    FROM located_persons
    JOIN household_income_per_capita USING (folioviv, foliohog, anio)
    LEFT JOIN peer_wages USING (entidad, anio)
    WHERE cohort IS NOT NULL
)
GROUP BY ALL
