-- uses: cohort_members, cohort_percentiles
SELECT m.*
FROM cohort_members m JOIN cohort_percentiles USING (anio, cohort)
WHERE income > income_p1 AND income < income_p99 AND total_minutos > minutes_p1 AND total_minutos < minutes_p99
  AND parentesco BETWEEN 301 AND 304
