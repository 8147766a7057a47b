SELECT table_name, anio, count(*) AS row_count, count(DISTINCT folioviv) AS dwellings,
       ifnull(sum(x), 0) AS control_total
FROM (
    SELECT 'viviendas', anio, folioviv, factor FROM viviendas
    UNION ALL SELECT 'hogares', anio, folioviv, factor FROM hogares
    UNION ALL SELECT 'poblacion', anio, folioviv, edad FROM poblacion
    UNION ALL SELECT 'ingresos', anio, folioviv, ing_tri FROM ingresos
    UNION ALL SELECT 'gastos_persona', anio, folioviv, gas_nm_tri FROM gastos_persona
    UNION ALL SELECT 'gastos_hogar', anio, folioviv, gasto_tri FROM gastos_hogar
) stored(table_name, anio, folioviv, x)
GROUP BY ALL
