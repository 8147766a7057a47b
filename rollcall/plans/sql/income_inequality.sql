-- The sum over all pairs is taken gap by gap: each gap between neighbors separates the weight below from that above.
-- uses: housed_households, price_deflators
SELECT anio, area AS entidad, count(*) AS households, sum(w) AS population, weighted_avg(x, w) AS mean_income,
       min(x) FILTER (2 * so_far >= total) AS median_income,
       sum(ifnull(gap, 0) * so_far * (total - so_far)) / nullif(sum(w) * sum(w * x), 0) AS gini
FROM (
    SELECT *, sum(w) OVER poorer AS so_far, sum(w) OVER (PARTITION BY anio, area) AS total,
           lead(x) OVER poorer - x AS gap
    FROM (
        SELECT anio, unnest([entidad, 'Total']) AS area, ing_cor / tot_integ * ifnull(deflator, 1) AS x,
               factor * tot_integ AS w
        FROM housed_households LEFT JOIN price_deflators USING (anio)
        WHERE factor > 0 AND tot_integ > 0 AND ing_cor >= 0
    )
    WHERE area IS NOT NULL
    WINDOW poorer AS (PARTITION BY anio, area ORDER BY x)
)
GROUP BY ALL
