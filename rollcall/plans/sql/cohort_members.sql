-- uses: analysis_variables
SELECT *, if(edad < 18, '15-17', '18-24') AS cohort, round(ingreso_pc_sin_jovenes, 6) AS income
FROM analysis_variables
WHERE anio IN (2018, 2024) AND edad BETWEEN 15 AND 24
