-- uses: housed_households, person_money
SELECT folioviv, foliohog, anio, count(*) AS members, count(*) FILTER (young) AS young_members,
       sum(income) AS ingreso_hogar, avg(income) AS ingreso_pc, avg(if(young, 0, income)) AS ingreso_pc_sin_jovenes
FROM (
    SELECT *, edad BETWEEN 15 AND 24 AS young, list_sum([0, ingreso_monetario, gasto_no_monetario]) AS income
    FROM poblacion LEFT JOIN person_money USING (folioviv, foliohog, numren, anio)
)
SEMI JOIN housed_households USING (folioviv, foliohog, anio)
GROUP BY ALL
