-- uses: located_persons
WITH people AS (FROM located_persons WHERE est_dis IS NOT NULL AND upm IS NOT NULL),
strata AS (SELECT anio, est_dis, count(DISTINCT upm) AS m FROM people GROUP BY ALL),
unit_totals AS (
    SELECT anio, entidad, cohort, est_dis, upm, count(*) AS persons, any_value(rate) AS rate,
           sum(factor * (attends - rate) / weight) AS total
    FROM (
        SELECT *, sum(factor) OVER area AS weight, sum(attends * factor) OVER area / weight AS rate
        FROM people
        WHERE cohort IS NOT NULL
        WINDOW area AS (PARTITION BY anio, entidad, cohort)
    )
    GROUP BY anio, entidad, cohort, est_dis, upm
),
stratum_variances AS (
    SELECT anio, entidad, cohort, est_dis, sum(persons) AS persons, any_value(rate) AS rate,
           ifnull(m * list_var_samp(list_resize(list(total), m, 0)), 0) AS variance
    FROM unit_totals JOIN strata USING (anio, est_dis)
    GROUP BY anio, entidad, cohort, est_dis, m
)
SELECT *, rate - 1.959964 * std_err AS ci_low, rate + 1.959964 * std_err AS ci_high
FROM (
    SELECT anio, entidad, cohort, sum(persons)::BIGINT AS persons, any_value(rate) AS rate,
           if(sqrt(sum(variance)) < 1e-7, 0, sqrt(sum(variance))) AS std_err
    FROM stratum_variances
    GROUP BY ALL
)
