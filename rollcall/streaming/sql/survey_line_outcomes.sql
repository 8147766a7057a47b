-- uses: line_outcomes
SELECT line_id, table_name, if(reason IS NULL, COLUMNS('^(folioviv|foliohog|numren)$'), NULL), anio,
       ifnull(reason, 'loaded') AS outcome
FROM line_outcomes
WHERE table_name IN ('viviendas', 'hogares', 'poblacion')
