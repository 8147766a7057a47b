-- uses: stored_keys
SELECT child_table, parent_table, parent_key[1] AS folioviv, parent_key[2] AS foliohog, parent_key[3] AS numren,
       anio, orphan_rows,
       EXISTS (FROM stored_keys p WHERE p.table_name = c.parent_table AND p.key = c.parent_key) AS in_other_year
FROM (
    SELECT table_name AS child_table, parent_table, parent_key, anio, count(*) AS orphan_rows
    FROM stored_keys
    WHERE parent_table IS NOT NULL
    GROUP BY ALL
) c
WHERE NOT EXISTS (FROM stored_keys p WHERE p.table_name = c.parent_table AND p.key = c.parent_key AND p.anio = c.anio)
