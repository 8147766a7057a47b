-- uses: declared_columns, expected_files, cleaned_lines
WITH file_columns AS (
    SELECT file_path, column_name, data_type, required,
           CASE WHEN data_type IS NULL THEN 'extra' WHEN in_header THEN 'present' ELSE 'absent' END AS status
    FROM (FROM expected_files JOIN declared_columns USING (table_name)
        WHERE file_path IS NOT NULL AND column_name != 'anio')
    FULL JOIN (SELECT file_path, unnest(names) AS column_name, true AS in_header FROM expected_files)
        USING (file_path, column_name)
),
examined AS (
    SELECT c.*, line_id, txt[column_name] IS NOT NULL AS filled,
           CASE WHEN column_name IN ('folioviv', 'foliohog', 'numren', 'id_viv', 'id_persona', 'ent')
                    OR (column_name = 'ubica_geo' AND NOT list_contains(names, 'entidad')) THEN id[column_name] IS NULL
                WHEN data_type = 'int' THEN whole[column_name] IS NULL
                WHEN data_type = 'double' THEN num[column_name] IS NULL
                ELSE NOT filled END AS is_null
    FROM file_columns c LEFT JOIN (FROM cleaned_lines WHERE len(cells) <= len(names)) USING (file_path)
)
SELECT file_path, column_name, status, count(line_id) AS line_count,
       if(status = 'extra', NULL, count(line_id) FILTER (is_null)) AS null_cells,
       if(status = 'extra', NULL, count(line_id) FILTER (is_null AND filled)) AS unreadable_cells,
       count(line_id) FILTER (is_null AND required) AS violations
FROM examined
GROUP BY file_path, column_name, status
