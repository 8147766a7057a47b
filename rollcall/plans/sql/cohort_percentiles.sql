-- uses: cohort_members
SELECT anio, cohort, persons,
       incomes[low] + (incomes[least(low + 1, persons)] - incomes[low]) * low_part AS income_p1,
       incomes[high] + (incomes[least(high + 1, persons)] - incomes[high]) * high_part AS income_p99,
       minutes[low] + (minutes[least(low + 1, persons)] - minutes[low]) * low_part AS minutes_p1,
       minutes[high] + (minutes[least(high + 1, persons)] - minutes[high]) * high_part AS minutes_p99
FROM (
    SELECT anio, cohort, count(*) AS persons, list_sort(list(income)) AS incomes,
           list_sort(list(total_minutos)) AS minutes,
           (persons - 1) // 100 + 1 AS low, (persons - 1) % 100 / 100 AS low_part,
           99 * (persons - 1) // 100 + 1 AS high, 99 * (persons - 1) % 100 / 100 AS high_part
    FROM cohort_members
    GROUP BY anio, cohort
)
