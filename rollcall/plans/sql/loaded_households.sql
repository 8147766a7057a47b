-- uses: line_outcomes
SELECT folioviv, foliohog, anio, num['ing_cor'] AS ing_cor, whole['tot_integ'] AS tot_integ,
       txt['educa_jefe'] AS educa_jefe, num['factor'] AS factor, whole['est_socio'] AS est_socio
FROM line_outcomes
WHERE table_name = 'hogares' AND reason IS NULL
