-- Persons whose household has a positive weight.
SELECT p.*, factor, est_socio, if(asis_esc = 1, 1, 0) AS attends,
       CASE WHEN edad BETWEEN 15 AND 17 THEN '15-17' WHEN edad BETWEEN 18 AND 24 THEN '18-24' END AS cohort,
       ifnull(MAP {1: 'Hombre', 2: 'Mujer'}[sexo], 'Desconocido') AS sexo_lbl
FROM poblacion p JOIN hogares USING (folioviv, foliohog, anio)
WHERE factor > 0
