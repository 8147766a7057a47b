-- uses: person_money, housed_households
SELECT entidad, anio,
       avg(ingreso_salarial) FILTER (asis_esc = 2 AND edad BETWEEN 15 AND 17 AND nivelaprob = 3 AND gradoaprob = 3)
           AS salario_secundaria_15_17,
       avg(ingreso_salarial) FILTER (asis_esc = 2 AND edad BETWEEN 18 AND 24 AND nivelaprob = 4 AND gradoaprob = 3)
           AS salario_prepa_18_24
FROM person_money
JOIN poblacion USING (folioviv, foliohog, numren, anio)
JOIN housed_households USING (folioviv, foliohog, anio)
GROUP BY ALL
