SELECT folioviv, foliohog, numren, anio, parentesco, sexo, edad, etnia, edo_conyug,
       MAP {1: 'Asiste', 2: 'No asiste'}[asis_esc] AS asistencia_escolar,
       tipoesc, otorg_b, ifnull(tiene_b, 0) AS tiene_beca,
       (60 * list_sum([0, hor_1, hor_3]) + list_sum([0, min_1, min_3]))::BIGINT AS tiempo_total_minutos,
       (CASE anio
            WHEN 2018 THEN disc1 BETWEEN 1 AND 7
            WHEN 2024 THEN list_has_any(
                [disc_ver, disc_oir, disc_brazo, disc_camin, disc_apren, disc_vest, disc_habla, disc_acti], ['3', '4'])
        END IS TRUE)::INT AS tiene_discapacidad,
       ifnull(list_position([nivelaprob = 2 AND gradoaprob = 6,
                             nivelaprob = 3 AND gradoaprob = 3,
                             nivelaprob = 4 AND gradoaprob = 3,
                             nivelaprob BETWEEN 5 AND 7 AND gradoaprob >= 4,
                             nivelaprob BETWEEN 8 AND 9], true), 0) AS escolaridad_num
FROM poblacion
