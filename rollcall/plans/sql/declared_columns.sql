-- The columns of the base tables, with their constraints.
SELECT table_name, column_name, ordinal_position::INT AS position,
       MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DOUBLE': 'double'}[c.data_type] AS data_type,
       column_name IN ('folioviv', 'foliohog', 'numren', 'anio', 'id_viv', 'id_persona')
           OR (table_name = 'ingresos' AND column_name = 'clave') AS required,
       required AND table_name IN ('viviendas', 'hogares', 'poblacion', 'censo_2020') AS in_key, parent_table
FROM information_schema.columns c
JOIN (VALUES ('viviendas', NULL), ('hogares', 'viviendas'), ('poblacion', 'hogares'), ('ingresos', 'poblacion'),
             ('gastos_persona', 'poblacion'), ('gastos_hogar', 'hogares'), ('censo_2020', NULL)
) parents(table_name, parent_table) USING (table_name)
