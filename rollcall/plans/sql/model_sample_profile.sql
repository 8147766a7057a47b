-- uses: design_rows
SELECT anio, cohort, term, count(*) AS n_rows, any_value(mean) AS mean_all,
       if(min(x) = max(x), 0, sqrt(weighted_avg((x - mean) ** 2, factor))) AS std_dev,
       min(x) AS min_value, max(x) AS max_value,
       weighted_avg(if(asis_esc_bin = 1, x, NULL), if(asis_esc_bin = 1, factor, NULL)) AS mean_attending,
       weighted_avg(if(asis_esc_bin = 0, x, NULL), if(asis_esc_bin = 0, factor, NULL)) AS mean_not_attending
FROM (
    SELECT *, sum(x * factor) OVER one_term / sum(factor) OVER one_term AS mean
    FROM (SELECT anio, cohort, asis_esc_bin, factor, unnest(terms) AS term, unnest(features) AS x FROM design_rows)
    WHERE factor > 0 AND term != 'Intercept'
    WINDOW one_term AS (PARTITION BY anio, cohort, term)
)
GROUP BY ALL
