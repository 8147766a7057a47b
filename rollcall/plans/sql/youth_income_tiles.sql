-- uses: covered_census
SELECT entidad, tile::INT AS tile, count(*) AS persons,
       min(ingtrmen) AS min_income, max(ingtrmen) AS max_income, avg(ingtrmen) AS mean_income
FROM (SELECT *, ntile(100) OVER (PARTITION BY entidad ORDER BY ingtrmen) AS tile FROM covered_census WHERE young_earner)
GROUP BY ALL
