-- uses: located_persons
SELECT anio, region, edad, count(*) AS persons, sum(factor) AS population, weighted_avg(attends, factor) AS rate
FROM located_persons
WHERE edad IS NOT NULL
GROUP BY ALL
