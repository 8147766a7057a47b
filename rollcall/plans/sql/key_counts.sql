-- uses: stored_keys
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, ifnull(max(copies), 0) AS max_copies
FROM (VALUES ('viviendas'), ('hogares'), ('poblacion'), ('censo_2020')) keyed(table_name)
LEFT JOIN (SELECT table_name, anio, key, count(*) AS copies FROM stored_keys GROUP BY ALL) USING (table_name)
GROUP BY ALL
