-- uses: line_outcomes
SELECT folioviv, anio, if(has_state, txt['ubica_geo'], mended) AS ubica_geo,
       if(has_state, txt['entidad'], mended[:2]) AS entidad,
       txt['tam_loc'] AS tam_loc, txt['est_dis'] AS est_dis, txt['upm'] AS upm, num['factor'] AS factor
FROM (
    SELECT *, list_contains(names, 'entidad') AS has_state,
           repeat('0', 5 - length(id['ubica_geo'])) || id['ubica_geo'] AS mended
    FROM line_outcomes
    WHERE table_name = 'viviendas' AND reason IS NULL
)
