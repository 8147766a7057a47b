-- uses: control_totals, line_outcomes
FROM control_totals WHERE anio != 2024
UNION ALL
SELECT table_name, anio, count(*), count(DISTINCT folioviv),
       ifnull(sum(CASE table_name WHEN 'poblacion' THEN whole.edad WHEN 'ingresos' THEN num.ing_tri
                      WHEN 'gastos_persona' THEN num.gas_nm_tri WHEN 'gastos_hogar' THEN num.gasto_tri
                          ELSE num.factor END), 0)
FROM line_outcomes
WHERE anio = 2024 AND reason IS NULL
GROUP BY ALL
