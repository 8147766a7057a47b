-- uses: weighted_persons
SELECT *, population / sum(population) OVER (PARTITION BY anio, cohort, sexo_lbl) AS share,
       rank() OVER (PARTITION BY anio, cohort, sexo_lbl ORDER BY population DESC)::INT AS reason_rank
FROM (
    SELECT anio, cohort, sexo_lbl, if(trim(no_asisb) != '', trim(no_asisb), 'sin_dato') AS reason,
           count(*) AS persons, sum(factor) AS population
    FROM weighted_persons
    WHERE asis_esc = 2 AND cohort IS NOT NULL
    GROUP BY ALL
)
