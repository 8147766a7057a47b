-- uses: line_outcomes
SELECT folioviv, foliohog, numren, anio,
       whole.parentesco, whole.sexo, whole.edad, whole.etnia, whole.hablaind, whole.edo_conyug, whole.asis_esc,
       whole.nivelaprob, whole.gradoaprob, whole.tipoesc, whole.tiene_b, txt.otorg_b, txt.no_asisb, whole.trabajo_mp,
       whole.hor_1, whole.min_1, whole.hor_2, whole.min_2, whole.hor_3, whole.min_3, whole.hor_4, whole.min_4,
       whole.hor_5, whole.min_5, whole.hor_6, whole.min_6, whole.hor_7, whole.min_7, whole.disc1,
       txt.disc_ver, txt.disc_oir, txt.disc_brazo, txt.disc_camin, txt.disc_apren, txt.disc_vest, txt.disc_habla,
       txt.disc_acti
FROM line_outcomes
WHERE table_name = 'poblacion' AND reason IS NULL
