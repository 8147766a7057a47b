-- The thirteen files of a delivery, with nulls for a missing one.
WITH files AS (
    SELECT *, [lower(trim(name, ' "')) FOR name IN string_split(replace(header_text, chr(65279), ''), ',')] AS names,
           (SELECT strlen(header_text) + 1 + ifnull(sum(strlen(line_text) + 1), 0)
            FROM raw_lines l WHERE l.file_id = f.file_id)::BIGINT AS size_bytes
    FROM raw_files f
),
wanted AS (
    SELECT table_name, parent_table, anio, module || '_' || anio || '.csv' AS wanted_path
    FROM (
        SELECT *, unnest([2018, 2024]) AS anio
        FROM (VALUES ('viviendas', 'viviendas', NULL), ('concentradohogar', 'hogares', 'viviendas'),
                     ('poblacion', 'poblacion', 'hogares'), ('ingresos', 'ingresos', 'poblacion'),
                     ('gastospersona', 'gastos_persona', 'poblacion'), ('gastoshogar', 'gastos_hogar', 'hogares')
        ) modules(module, table_name, parent_table)
    )
    UNION ALL
    SELECT 'censo_2020', NULL, 2020, first(file_path ORDER BY size_bytes DESC, file_path)
    FROM files
    WHERE starts_with(file_path, 'censo_2020/') AND file_path ILIKE '%.csv'
)
SELECT table_name, parent_table, anio, files.* FROM wanted LEFT JOIN files ON file_path = wanted_path
