-- uses: covered_census
SELECT entidad, count(*) AS persons, avg(ingtrmen) FILTER (tile <= 50) AS lower_half_mean,
       min(ingtrmen) FILTER (factor > 0 AND 2 * so_far >= total) AS weighted_median
FROM (
    SELECT *, ntile(100) OVER poorer AS tile, sum(factor) FILTER (factor > 0) OVER poorer AS so_far,
           sum(factor) FILTER (factor > 0) OVER (PARTITION BY entidad) AS total
    FROM covered_census
    WHERE young_earner
    WINDOW poorer AS (PARTITION BY entidad ORDER BY ingtrmen)
)
GROUP BY ALL
