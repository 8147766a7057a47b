-- uses: located_persons, person_base
SELECT anio, cohort, ifnull(sexo_lbl, 'Total') AS sexo_lbl, ifnull(ambito, 'Total') AS ambito,
       ifnull(indigenous, 'Total') AS indigena, ifnull(disabled, 'Total') AS discapacidad,
       ifnull(online, 'Total') AS internet,
       count(*) AS persons, sum(factor) AS population, weighted_avg(attends, factor) AS rate
FROM (
    SELECT p.*, if(p.etnia = 1, 'Sí', 'No') AS indigenous, if(tiene_discapacidad = 1, 'Sí', 'No') AS disabled,
           if(tiene_internet = 1, 'Sí', 'No') AS online
    FROM located_persons p JOIN person_base USING (folioviv, foliohog, numren, anio)
    WHERE cohort IS NOT NULL
) y
GROUP BY anio, cohort, CUBE (y.sexo_lbl, y.ambito, indigenous, disabled, online)
