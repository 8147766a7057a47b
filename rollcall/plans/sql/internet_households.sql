SELECT folioviv, foliohog FROM gastos_hogar GROUP BY ALL HAVING bool_or(clave IN ('R008', 'R010', 'R011'))
