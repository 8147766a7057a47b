-- uses: covered_census
SELECT entidad, cohort, adult_nivacad, count(*) AS persons, sum(factor) AS population,
       weighted_avg(if(asisten = 1, 1, 0), factor) AS rate
FROM (
    SELECT *, max(nivacad) FILTER (edad BETWEEN 25 AND 998 AND nivacad != 99) OVER (PARTITION BY id_viv)
        AS adult_nivacad
    FROM covered_census
)
WHERE factor > 0 AND cohort IS NOT NULL
GROUP BY ALL
