-- uses: late_lines, price_deflators
SELECT folioviv, foliohog, numren, anio, if(bool_or(is_income AND NOT late), 'updated', 'inserted') AS action,
       count(*) FILTER (late) AS late_records,
       sum(amount * ifnull(deflator, 1)) FILTER (is_income) AS ingreso_monetario,
       sum(if(clave = 'P001', amount * ifnull(deflator, 1), 0)) FILTER (is_income) AS ingreso_salarial,
       ifnull(sum(amount * ifnull(deflator, 1)) FILTER (NOT is_income), 0) AS gasto_no_monetario
FROM (
    SELECT folioviv, foliohog, numren, anio, clave, ing_tri AS amount, true AS is_income, false AS late FROM ingresos
    UNION ALL SELECT folioviv, foliohog, numren, anio, clave, gas_nm_tri, false, false FROM gastos_persona
    UNION ALL
    SELECT folioviv, foliohog, numren, anio, txt.clave, if(table_name = 'ingresos', num.ing_tri, num.gas_nm_tri),
           table_name = 'ingresos', true
    FROM late_lines
    WHERE appended AND parent_table = 'poblacion'
)
LEFT JOIN price_deflators USING (anio)
GROUP BY ALL
HAVING bool_or(late) AND bool_or(is_income)
