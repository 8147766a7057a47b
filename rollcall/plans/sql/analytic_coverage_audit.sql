-- uses: analytic_table, person_in_kind, internet_by_year
SELECT anio, count(*) AS persons, count(*) FILTER (kept IS NULL) AS dropped_persons,
       count(kept) FILTER (in_census IS NULL) AS without_census,
       count(kept) FILTER (ifnull(factor, 0) <= 0) AS without_weight,
       count(kept) FILTER (spends AND gasto_no_monetario IS NULL) AS in_kind_persons,
       ifnull(sum(in_kind) FILTER (kept AND gasto_no_monetario IS NULL), 0) AS in_kind_lost,
       count(*) FILTER (tiene_internet = 1 AND same_year IS NULL) AS borrowed_internet
FROM poblacion
LEFT JOIN (SELECT *, true AS kept FROM analytic_table) USING (folioviv, foliohog, numren, anio)
LEFT JOIN (SELECT *, true AS spends FROM person_in_kind) USING (folioviv, foliohog, numren, anio)
LEFT JOIN internet_by_year USING (folioviv, foliohog, anio)
LEFT JOIN (SELECT entidad, true AS in_census FROM state_indicators) USING (entidad)
GROUP BY ALL
