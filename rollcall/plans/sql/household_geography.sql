-- uses: housed_households
SELECT folioviv, foliohog, anio, factor, ing_cor, est_socio, upm, est_dis, ubica_geo, tam_loc,
       if(tot_integ > 10, 10, tot_integ) AS tot_integ, entidad, ambito,
       coalesce(region, 'Desconocido') AS region,
       EXISTS (FROM gastos_hogar e
               WHERE e.folioviv = h.folioviv AND e.foliohog = h.foliohog AND e.clave IN ('R008', 'R010', 'R011')
       )::INT AS tiene_internet
FROM housed_households h
LEFT JOIN (
    SELECT region, unnest(string_split(states, ' ')) AS entidad
    FROM (VALUES ('Norte', '02 05 08 19 26 28'),
                 ('Norte-occidente', '03 10 18 25 32'),
                 ('Centro-norte', '01 06 14 16 24'),
                 ('Centro', '09 11 13 15 17 21 22 29'),
                 ('Sur', '04 07 12 20 23 27 30 31')) regions(region, states)
) USING (entidad)
