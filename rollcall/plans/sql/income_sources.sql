-- uses: weighted_persons, price_deflators
SELECT *, total_income / weighted_recipients AS mean_income,
       total_income / nullif(sum(total_income) OVER (PARTITION BY anio), 0) AS share
FROM (
    SELECT anio, clave, count(*) FILTER (nth = 1) AS recipients, sum(factor) FILTER (nth = 1) AS weighted_recipients,
           sum(amount * factor) AS total_income, sum(if(cohort IS NULL, 0, amount * factor)) AS youth_income
    FROM (
        SELECT *, ifnull(ing_tri, 0) * ifnull(deflator, 1) AS amount,
               row_number() OVER (PARTITION BY folioviv, foliohog, numren, anio, clave) AS nth
        FROM ingresos
        JOIN weighted_persons USING (folioviv, foliohog, numren, anio)
        LEFT JOIN price_deflators USING (anio)
    )
    GROUP BY ALL
)
