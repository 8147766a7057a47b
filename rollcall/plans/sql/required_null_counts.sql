SELECT table_name, column_name, row_count, row_count - filled AS null_rows
FROM (
    SELECT 'viviendas' AS table_name, count(*) AS row_count, count(COLUMNS('folioviv|anio')) FROM viviendas
    UNION ALL BY NAME SELECT 'hogares' AS table_name, count(*) AS row_count, count(COLUMNS('folio|anio')) FROM hogares
    UNION ALL BY NAME
    SELECT 'poblacion' AS table_name, count(*) AS row_count, count(COLUMNS('folio|numren|anio')) FROM poblacion
    UNION ALL BY NAME
    SELECT 'ingresos' AS table_name, count(*) AS row_count, count(COLUMNS('folio|numren|anio|clave')) FROM ingresos
    UNION ALL BY NAME
    SELECT 'gastos_persona' AS table_name, count(*) AS row_count, count(COLUMNS('folio|numren|anio'))
    FROM gastos_persona
    UNION ALL BY NAME
    SELECT 'gastos_hogar' AS table_name, count(*) AS row_count, count(COLUMNS('folio|anio')) FROM gastos_hogar
    UNION ALL BY NAME SELECT 'censo_2020' AS table_name, count(*) AS row_count, count(COLUMNS('^id_')) FROM censo_2020
) UNPIVOT (filled FOR column_name IN (folioviv, foliohog, numren, anio, clave, id_viv, id_persona))
