-- uses: covered_census
SELECT entidad,
       count(*) FILTER (active) AS labor_force,
       sum(factor * (conact = 30)::INT) FILTER (active) / nullif(sum(factor) FILTER (active), 0) AS tasa_desempleo_ent,
       count(*) FILTER (works) AS employed,
       sum(factor * (sittra = 5)::INT) FILTER (works) / nullif(sum(factor) FILTER (works), 0) AS tasa_cuenta_propia_ent
FROM (
    SELECT *, edad BETWEEN 25 AND 65 AND (conact IN (10, 30) OR conact BETWEEN 13 AND 20) AS active,
           conact BETWEEN 10 AND 20 AND sittra NOT IN (9, 99) AS works
    FROM covered_census
)
GROUP BY ALL
