-- uses: price_deflators, person_in_kind
SELECT i.*, ifnull(in_kind, 0) AS gasto_no_monetario
FROM (
    SELECT folioviv, foliohog, numren, anio,
           sum(ing_tri * ifnull(deflator, 1)) AS ingreso_monetario,
           sum(if(clave = 'P001', ing_tri * ifnull(deflator, 1), 0)) AS ingreso_salarial
    FROM ingresos LEFT JOIN price_deflators USING (anio)
    GROUP BY ALL
) i
LEFT JOIN person_in_kind USING (folioviv, foliohog, numren, anio)
