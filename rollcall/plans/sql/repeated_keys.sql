-- uses: cleaned_lines, declared_columns
WITH cleaned_values AS (
    SELECT line_id, table_name, position,
           array_to_string(key, '|') || if(table_name = 'censo_2020', '', '|' || anio) AS key_text,
           CASE WHEN in_key THEN NULL
                WHEN column_name = 'ent' THEN repeat('0', 2 - length(id.ent)) || id.ent
                WHEN column_name = 'ubica_geo' AND NOT list_contains(names, 'entidad')
                    THEN repeat('0', 5 - length(id.ubica_geo)) || id.ubica_geo
                WHEN data_type = 'int' THEN whole[column_name]::VARCHAR
                WHEN data_type = 'double' THEN if(num[column_name] = 0, 0, num[column_name])::VARCHAR
                ELSE txt[column_name] END AS cleaned
    FROM (FROM cleaned_lines WHERE fault IS NULL AND key IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY file_id, key) > 1)
    JOIN declared_columns USING (table_name)
)
SELECT table_name, key_text, count(*) AS line_count, count(DISTINCT version) AS versions, min(line_id) AS first_line_id
FROM (SELECT line_id, table_name, key_text, list(cleaned ORDER BY position) AS version FROM cleaned_values GROUP BY ALL)
GROUP BY ALL
