-- Every cleaned line with the reason why a load into an empty store refuses it, or null.
-- uses: cleaned_lines
WITH RECURSIVE accepted_keys AS (
    SELECT table_name, anio, key FROM cleaned_lines WHERE fault IS NULL AND parent_table IS NULL
    UNION
    SELECT c.table_name, c.anio, c.key
    FROM cleaned_lines c JOIN accepted_keys p ON p.table_name = c.parent_table AND p.anio = c.anio
        AND p.key = c.parent_key
    WHERE c.fault IS NULL AND c.key IS NOT NULL
)
SELECT c.*,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN c.key IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY file_id, c.key, fault)
                THEN 'repeated_key'
            WHEN parent_table IS NOT NULL AND p.key IS NULL THEN 'orphan' END AS reason
FROM cleaned_lines c LEFT JOIN accepted_keys p ON p.table_name = c.parent_table AND p.anio = c.anio
    AND p.key = c.parent_key
