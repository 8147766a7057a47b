-- uses: expected_files, line_outcomes
SELECT table_name, anio, f.file_path, if(f.file_path IS NULL, 'missing', 'loaded') AS status,
       count(line_id) AS lines_read,
       count(line_id) FILTER (reason IS NULL) AS rows_loaded, count(reason) AS rows_rejected
FROM expected_files f LEFT JOIN line_outcomes USING (table_name, anio)
GROUP BY ALL
