-- uses: expected_files, late_lines, stored_keys
SELECT table_name, anio, ifnull(any_value(stored_rows), 0) AS rows_before, count(*) FILTER (appended) AS rows_appended,
       count(*) FILTER (NOT appended) AS rows_rejected, rows_before + rows_appended AS rows_after
FROM expected_files
LEFT JOIN (SELECT table_name, anio, count(*) AS stored_rows FROM stored_keys GROUP BY ALL) USING (table_name, anio)
LEFT JOIN late_lines USING (table_name, anio)
GROUP BY table_name, anio
