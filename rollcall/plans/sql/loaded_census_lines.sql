-- uses: line_outcomes
SELECT id.id_viv, id.id_persona, repeat('0', 2 - length(id.ent)) || id.ent AS ent, whole.edad, num.ingtrmen, num.factor,
       whole.cobertura, whole.asisten, whole.nivacad, whole.escolari, whole.conact, whole.sittra, line_id
FROM line_outcomes
WHERE table_name = 'censo_2020' AND reason IS NULL
