-- uses: weighted_persons
SELECT anio, cohort, sexo_lbl, attends, activity, count(*) AS persons, weighted_avg(spent, factor) AS mean_hours,
       weighted_avg((spent > 0)::INT, factor) AS participation,
       sum(spent * factor) FILTER (spent > 0) / sum(factor) FILTER (spent > 0) AS participant_hours
FROM (
    SELECT *, ifnull([hor_1, hor_2, hor_3, hor_4, hor_5, hor_6, hor_7][activity], 0)
                  + ifnull([min_1, min_2, min_3, min_4, min_5, min_6, min_7][activity], 0) / 60 AS spent
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS activity FROM weighted_persons WHERE cohort IS NOT NULL)
)
GROUP BY ALL
