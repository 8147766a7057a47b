-- uses: cohort_percentiles, trimmed_members
SELECT anio, cohort, ifnull(persons, 0) AS persons, income_p1, income_p99, minutes_p1, minutes_p99,
       ifnull(kept, 0) AS sample_size
FROM (VALUES (2018, '15-17'), (2018, '18-24'), (2024, '15-17'), (2024, '18-24')) samples(anio, cohort)
LEFT JOIN cohort_percentiles USING (anio, cohort)
LEFT JOIN (SELECT anio, cohort, count(*) AS kept FROM trimmed_members GROUP BY ALL) USING (anio, cohort)
