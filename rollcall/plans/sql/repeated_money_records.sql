SELECT table_name, anio, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, max(copies) AS max_copies,
       sum(amount * copies) AS total_amount, sum(amount * (copies - 1)) AS surplus_amount,
       bool_and(copies > 1) AS looks_reloaded
FROM (
    SELECT *, list_sum([0, ing_tri, gasto_tri, gas_nm_tri]) AS amount, count(*) AS copies
    FROM (
        SELECT 'ingresos' AS table_name, * FROM ingresos
        UNION ALL BY NAME SELECT 'gastos_persona' AS table_name, * FROM gastos_persona
        UNION ALL BY NAME SELECT 'gastos_hogar' AS table_name, * FROM gastos_hogar
    )
    GROUP BY ALL
)
GROUP BY ALL
