-- uses: declared_columns, expected_files, cleaned_lines
SELECT column_name, file_path, size_bytes, list_contains(names, column_name) AS present,
       if(present, [ifnull(cells[list_position(names, column_name)], '') FOR cells IN first_lines], []) AS first_values
FROM declared_columns
JOIN expected_files USING (table_name)
JOIN (
    SELECT 'censo_2020' AS table_name, ifnull(list(cells ORDER BY line_id)[:5], []) AS first_lines
    FROM cleaned_lines l
    WHERE l.table_name = 'censo_2020'
) USING (table_name)
WHERE file_path IS NOT NULL
