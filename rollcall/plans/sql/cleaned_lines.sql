-- Every non-blank line of the expected files. `txt`, `num` and `whole` map column names to its cleaned cells.
-- uses: expected_files
WITH split AS (
    SELECT *,
           [trim(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ' ')
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM raw_lines JOIN expected_files USING (file_id)
    WHERE trim(line_text, ' ') != ''
),
texts AS (SELECT *, [if(cell IN ('', 'NA', 'nan'), NULL, cell) FOR cell IN list_resize(cells, len(names))] AS texts
    FROM split),
numbers AS (
    SELECT *,
           [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE)),
               try_cast(cell AS DOUBLE), NULL) FOR cell IN texts] AS numbers
    FROM texts
),
mapped AS (
    SELECT * EXCLUDE (texts, numbers), map(names, texts) AS txt, map(names, numbers) AS num,
           map(names, [if(x = floor(x), try_cast(x AS INT), NULL) FOR x IN numbers]) AS whole,
           map(names, [nullif(split_part(cell, '.', 1), '') FOR cell IN texts]) AS id
    FROM numbers
),
identified AS (
    SELECT *, repeat('0', 10 - length(id['folioviv'])) || id['folioviv'] AS folioviv,
           if(table_name = 'viviendas', NULL, id['foliohog']) AS foliohog,
           if('poblacion' IN (table_name, parent_table), repeat('0', 2 - length(id['numren'])) || id['numren'], NULL)
               AS numren,
           CASE WHEN table_name = 'censo_2020' THEN [id['id_viv'], id['id_persona']]
                WHEN table_name = 'viviendas' THEN [folioviv]
                WHEN table_name IN ('hogares', 'gastos_hogar') THEN [folioviv, foliohog]
                ELSE [folioviv, foliohog, numren] END AS identifiers
    FROM mapped
)
SELECT *, if(table_name IN ('viviendas', 'hogares', 'poblacion', 'censo_2020'), identifiers, NULL) AS key,
       if(key IS NULL, identifiers, identifiers[:-2]) AS parent_key,
       CASE WHEN len(cells) > len(names) THEN 'surplus_cells'
            WHEN list_count(identifiers) < len(identifiers) OR (table_name = 'ingresos' AND txt['clave'] IS NULL)
                THEN 'null_required' END AS fault
FROM identified
