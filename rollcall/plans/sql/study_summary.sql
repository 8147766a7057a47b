-- The summary that ends a whole run of the study, given the tables that it has loaded.
-- uses: analytic_table, model_samples
SELECT anio, region, count(*) AS persons, ifnull(sum(w), 0) AS population,
       sum(w * if(asistencia_escolar = 'Asiste', 1, 0)) / sum(w) AS attendance_rate,
       sum(w * ingreso_total_bruto) / sum(w) AS mean_income,
       sum(w * censo_pct_prepa) / sum(w) FILTER (censo_pct_prepa IS NOT NULL) AS mean_pct_prepa,
       count(cohort) AS model_rows
FROM (SELECT *, if(factor > 0, factor, NULL) AS w FROM analytic_table)
LEFT JOIN model_samples USING (folioviv, foliohog, numren, anio)
GROUP BY ALL
