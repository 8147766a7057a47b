SELECT folioviv, foliohog, anio, tot_integ, ifnull(listed, 0) AS members, ifnull(listed_heads, 0) AS heads,
       ing_cor, ifnull(recorded, 0) AS recorded_income,
       tot_integ IS NULL OR tot_integ != members AS size_differs, heads != 1 AS head_wrong,
       ing_cor IS NULL OR recorded_income > ing_cor + 0.005 AS income_short
FROM hogares
LEFT JOIN (
    SELECT folioviv, foliohog, anio, count(*) AS listed, count(*) FILTER (parentesco = 101) AS listed_heads
    FROM poblacion
    GROUP BY ALL
) USING (folioviv, foliohog, anio)
LEFT JOIN (SELECT folioviv, foliohog, anio, sum(ing_tri) AS recorded FROM ingresos GROUP BY ALL)
    USING (folioviv, foliohog, anio)
WHERE size_differs OR head_wrong OR income_short
