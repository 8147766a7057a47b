-- uses: weighted_persons
SELECT anio, cohort, est_socio, tipoesc, count(*) AS students, count(held) AS holders, sum(factor) AS population,
       ifnull(sum(held), 0) / sum(factor) AS coverage,
       first(grantor ORDER BY granted DESC, grantor) FILTER (grantor != '') AS main_grantor,
       max(granted) FILTER (grantor != '') / sum(held) AS grantor_share
FROM (
    SELECT *, sum(held) OVER (PARTITION BY anio, cohort, est_socio, tipoesc, grantor) AS granted
    FROM (
        SELECT *, if(tiene_b = 1, factor, NULL) AS held, if(tiene_b = 1, trim(otorg_b), NULL) AS grantor
        FROM weighted_persons
        WHERE asis_esc = 1 AND cohort IS NOT NULL
    )
)
GROUP BY ALL
