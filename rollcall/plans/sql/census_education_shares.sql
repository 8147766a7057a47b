-- uses: covered_census
SELECT entidad, count(*) AS persons,
       sum(factor * (nivacad < 3 OR (nivacad = 3 AND escolari >= 3))::INT) / nullif(sum(factor), 0) AS pct_secundaria,
       sum(factor * upper_secondary::INT) / nullif(sum(factor), 0) AS pct_prepa_o_mas,
       sum(factor * (nivacad >= 11)::INT) / nullif(sum(factor), 0) AS pct_lic_o_mas
FROM covered_census
WHERE schooling_known AND edad >= 15
GROUP BY ALL
