-- Every stored row's table, year, key and parent key. The census counts as the year 2020.
SELECT 'viviendas' AS table_name, anio, [folioviv] AS key, NULL AS parent_table, NULL AS parent_key FROM viviendas
UNION ALL SELECT 'hogares', anio, [folioviv, foliohog], 'viviendas', [folioviv] FROM hogares
UNION ALL SELECT 'poblacion', anio, [folioviv, foliohog, numren], 'hogares', [folioviv, foliohog] FROM poblacion
UNION ALL SELECT 'ingresos', anio, NULL, 'poblacion', [folioviv, foliohog, numren] FROM ingresos
UNION ALL SELECT 'gastos_persona', anio, NULL, 'poblacion', [folioviv, foliohog, numren] FROM gastos_persona
UNION ALL SELECT 'gastos_hogar', anio, NULL, 'hogares', [folioviv, foliohog] FROM gastos_hogar
UNION ALL SELECT 'censo_2020', 2020, [id_viv, id_persona], NULL, NULL FROM censo_2020
