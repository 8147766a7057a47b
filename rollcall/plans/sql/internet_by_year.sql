SELECT DISTINCT folioviv, foliohog, anio, 1 AS same_year FROM gastos_hogar WHERE clave IN ('R008', 'R010', 'R011')
