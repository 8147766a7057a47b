-- uses: person_base
SELECT folioviv, foliohog, anio,
       max(escolaridad_num) FILTER (parentesco = 101) AS escolaridad_jefe,
       max(escolaridad_num) FILTER (parentesco = 201) AS escolaridad_conyuge
FROM person_base
GROUP BY ALL
