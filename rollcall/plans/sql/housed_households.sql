-- Households whose dwelling exists, with the dwelling's place and sampling design.
SELECT h.*, d.upm, d.est_dis, d.ubica_geo, d.tam_loc, d.factor AS dwelling_factor,
       left(if(length(d.ubica_geo) = 4, '0', '') || d.ubica_geo, 2) AS entidad,
       if(d.tam_loc = '4', 'Rural', 'Urbano') AS ambito
FROM hogares h JOIN viviendas d USING (folioviv, anio)
