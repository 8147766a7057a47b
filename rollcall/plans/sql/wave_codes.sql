WITH answers AS (
    SELECT 'viviendas' AS table_name, anio, 'tam_loc' AS column_name, tam_loc AS code FROM viviendas
    UNION ALL SELECT 'hogares', anio, 'educa_jefe', educa_jefe FROM hogares
    UNION ALL SELECT 'hogares', anio, 'est_socio', est_socio::VARCHAR FROM hogares
    UNION ALL SELECT 'ingresos', anio, 'clave', clave FROM ingresos
    UNION ALL SELECT 'gastos_persona', anio, 'clave', clave FROM gastos_persona
    UNION ALL SELECT 'gastos_hogar', anio, 'clave', clave FROM gastos_hogar
    UNION ALL SELECT 'poblacion', anio::INTEGER, column_name, code
    FROM (SELECT COLUMNS(*)::VARCHAR FROM poblacion) UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        parentesco, sexo, etnia, hablaind, edo_conyug, asis_esc, nivelaprob, gradoaprob, tipoesc, tiene_b, otorg_b,
        no_asisb, trabajo_mp, disc1, disc_ver, disc_oir, disc_brazo, disc_camin, disc_apren, disc_vest, disc_habla,
        disc_acti))
), shares AS (
    SELECT table_name, column_name, code,
           count(*) FILTER (anio = 2018) AS rows_2018, count(*) FILTER (anio = 2024) AS rows_2024,
           rows_2018 / nullif(sum(rows_2018) OVER same_column, 0) AS share_2018,
           rows_2024 / nullif(sum(rows_2024) OVER same_column, 0) AS share_2024
    FROM answers WHERE anio IN (2018, 2024)
    GROUP BY table_name, column_name, code
    WINDOW same_column AS (PARTITION BY table_name, column_name)
)
SELECT *, sum(abs(share_2018 - share_2024)) OVER (PARTITION BY table_name, column_name) / 2 AS drift FROM shares
