-- Census persons with sufficient coverage, with their state and the universes that they belong to.
SELECT *, format('{:02d}', ifnull(try_cast(trim(ent) AS BIGINT), 0)) AS entidad,
       CASE WHEN edad BETWEEN 15 AND 17 THEN '15-17' WHEN edad BETWEEN 18 AND 24 THEN '18-24' END AS cohort,
       ingtrmen BETWEEN 1 AND 888887 AS earns,
       earns AND asisten = 3 AND edad BETWEEN 18 AND 25 AS young_earner,
       99 NOT IN (nivacad, escolari) AS schooling_known,
       nivacad >= 10 OR nivacad = 8 OR (nivacad BETWEEN 4 AND 5 AND escolari >= 3) AS upper_secondary
FROM censo_2020
WHERE cobertura IN (1, 2)
