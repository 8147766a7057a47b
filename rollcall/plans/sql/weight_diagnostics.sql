-- uses: housed_households
SELECT anio, entidad, count(*) AS households, count(DISTINCT upm) AS units, count(DISTINCT est_dis) AS strata,
       count(DISTINCT est_dis) FILTER (stratum_units = 1) AS single_unit_strata,
       count(*) - count(w) AS unusable_weights,
       count(*) FILTER (factor != dwelling_factor) AS differing_weights,
       sum(w) AS weight_sum, max(w) AS weight_max, sum(w) ** 2 / sum(w * w) AS effective_size
FROM (
    SELECT *, if(factor > 0, factor, NULL) AS w,
           count(DISTINCT upm) OVER (PARTITION BY anio, entidad, est_dis) AS stratum_units
    FROM housed_households
)
GROUP BY ALL
