-- uses: covered_census
SELECT entidad,
       count(*) FILTER (young_earner) AS young_earners,
       count(*) FILTER (graduate) AS graduate_earners,
       count(*) FILTER (ordinary) AS all_earners,
       sum(mass) FILTER (young_earner) / nullif(sum(factor) FILTER (young_earner), 0) AS ingreso_juv_media,
       sum(mass) FILTER (graduate) / nullif(sum(factor) FILTER (graduate), 0) AS ingreso_adul_lic,
       sum(mass) FILTER (ordinary) / nullif(sum(factor) FILTER (ordinary), 0) AS ingreso_ent_promedio
FROM (
    SELECT *, ingtrmen * factor AS mass, ingtrmen BETWEEN 0 AND 200000 AS ordinary,
           earns AND edad BETWEEN 25 AND 65 AND (nivacad IN (12, 13, 14) OR (nivacad = 11 AND escolari >= 4))
               AS graduate
    FROM covered_census
)
GROUP BY ALL
