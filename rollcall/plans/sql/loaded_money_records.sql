-- uses: line_outcomes
SELECT line_id, table_name, folioviv, foliohog, numren, anio, txt['clave'] AS clave,
       if(table_name = 'ingresos', num['ing_tri'], NULL) AS ing_tri,
       if(table_name = 'gastos_hogar', num['gasto_tri'], NULL) AS gasto_tri,
       if(table_name = 'ingresos', NULL, num['gas_nm_tri']) AS gas_nm_tri
FROM line_outcomes
WHERE key IS NULL AND reason IS NULL
