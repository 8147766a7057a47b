-- uses: late_lines, declared_columns
WITH winners AS (FROM late_lines
    WHERE table_name IN ('viviendas', 'hogares', 'poblacion') AND fault IS NULL AND is_last),
stored_values AS (
    UNPIVOT (
        SELECT 'viviendas' AS table_name, [folioviv] AS key, COLUMNS(*)::VARCHAR FROM viviendas
        UNION ALL BY NAME SELECT 'hogares' AS table_name, [folioviv, foliohog] AS key, COLUMNS(*)::VARCHAR FROM hogares
        UNION ALL BY NAME
        SELECT 'poblacion' AS table_name, [folioviv, foliohog, numren] AS key, COLUMNS(*)::VARCHAR FROM poblacion
    ) ON COLUMNS(* EXCLUDE (table_name, key, anio)) INTO NAME column_name VALUE old_value
),
new_values AS (
    SELECT line_id, table_name, key, anio::VARCHAR AS anio, column_name, position,
           repeat('0', 5 - length(id.ubica_geo)) || id.ubica_geo AS mended,
           CASE WHEN column_name = 'ubica_geo' AND NOT list_contains(names, 'entidad') THEN mended
                WHEN column_name = 'entidad' AND NOT list_contains(names, 'entidad') THEN mended[:2]
                WHEN data_type = 'int' THEN whole[column_name]::VARCHAR
                WHEN data_type = 'double' THEN num[column_name]::VARCHAR
                ELSE txt[column_name] END AS new_value
    FROM winners JOIN declared_columns USING (table_name)
    WHERE is_stored AND NOT in_key
),
differences AS (
    SELECT line_id, list(column_name ORDER BY position) AS changed
    FROM new_values LEFT JOIN stored_values USING (table_name, key, anio, column_name)
    WHERE new_value IS DISTINCT FROM old_value
    GROUP BY ALL
)
SELECT line_id, table_name, folioviv, foliohog, numren, anio,
       CASE WHEN changed IS NOT NULL THEN 'updated' WHEN is_stored THEN 'unchanged'
            WHEN has_parent THEN 'inserted' ELSE 'orphan' END AS action,
       ifnull(changed, []) AS changed_columns
FROM winners LEFT JOIN differences USING (line_id)
