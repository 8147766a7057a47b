-- Every cleaned line, checked against the stored tables as well as the delivery.
-- uses: cleaned_lines, stored_keys
WITH RECURSIVE known_keys AS (
    (SELECT table_name, anio, key FROM stored_keys WHERE key IS NOT NULL
     UNION SELECT table_name, anio, key FROM cleaned_lines WHERE fault IS NULL AND parent_table IS NULL)
    UNION
    SELECT c.table_name, c.anio, c.key
    FROM cleaned_lines c JOIN known_keys p ON p.table_name = c.parent_table AND p.anio = c.anio AND p.key = c.parent_key
    WHERE c.fault IS NULL AND c.key IS NOT NULL
)
SELECT c.*, s.key IS NOT NULL AS is_stored, c.parent_table IS NULL OR p.key IS NOT NULL AS has_parent,
       line_id = max(line_id) OVER same_key AS is_last,
       fault IS NULL AND NOT is_stored AND has_parent AND (c.key IS NULL OR line_id = min(line_id) OVER same_key)
           AS appended
FROM cleaned_lines c
LEFT JOIN stored_keys s ON s.table_name = c.table_name AND s.anio = c.anio AND s.key = c.key
LEFT JOIN known_keys p ON p.table_name = c.parent_table AND p.anio = c.anio AND p.key = c.parent_key
WINDOW same_key AS (PARTITION BY file_id, c.key, fault)
