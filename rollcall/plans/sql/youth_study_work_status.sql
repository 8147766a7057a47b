-- uses: weighted_persons
SELECT anio, edad, sexo_lbl, count(*) AS persons, sum(factor) AS population,
       weighted_avg(if(asis_esc = 1 AND trabajo_mp = 2, 1, 0), factor) AS study_only,
       weighted_avg(if(asis_esc = 1 AND trabajo_mp = 1, 1, 0), factor) AS study_and_work,
       weighted_avg(if(asis_esc = 2 AND trabajo_mp = 1, 1, 0), factor) AS work_only,
       weighted_avg(if(asis_esc = 2 AND trabajo_mp = 2, 1, 0), factor) AS neither,
       weighted_avg(if(asis_esc IN (1, 2) AND trabajo_mp IN (1, 2), 0, 1), factor) AS undetermined
FROM weighted_persons
WHERE cohort IS NOT NULL
GROUP BY ALL
