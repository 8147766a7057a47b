-- uses: analytic_table
SELECT *, CASE WHEN breakdown = 'region' THEN row_number() OVER (
              PARTITION BY breakdown ORDER BY round(tasa_asistencia, 9) NULLS LAST, category) END::INT AS region_rank
FROM (
    SELECT breakdown, category, sum(person)::BIGINT AS persons,
           ifnull(sum(factor) FILTER (attends) / nullif(sum(factor), 0), 0) AS tasa_sin_nulos,
           if(count(factor) = count(*), tasa_sin_nulos, NULL) AS tasa_asistencia
    FROM (
        SELECT unnest(['total', 'edad', 'sexo', 'region']) AS breakdown,
               unnest(['total', edad::VARCHAR, MAP {1: 'Hombre', 2: 'Mujer'}[sexo], region]) AS category,
               1 AS person, factor, asistencia_escolar = 'Asiste' AS attends
        FROM analytic_table
        WHERE anio = 2018
        UNION ALL SELECT 'total', 'total', 0, 0, false
    )
    WHERE category IS NOT NULL
    GROUP BY breakdown, category
)
