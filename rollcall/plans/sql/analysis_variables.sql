-- uses: analytic_table, household_income_per_capita
SELECT folioviv, foliohog, numren, anio, edad, parentesco, region, entidad, upm, factor,
       if(asis_esc = 1, 1, 0) AS asis_esc_bin, if(sexo = 1, 1, 0) AS hombre, if(etnia = 1, 1, 0) AS indigena,
       if(ambito = 'Urbano', 1, 0) AS urbano, tiene_discapacidad AS discapacidad, tiene_internet AS internet,
       tiempo_total_minutos AS total_minutos, tot_integ AS tot_integ_num,
       greatest(escolaridad_jefe, escolaridad_conyuge, 0) AS escolaridad_padres,
       tiempo_total_minutos / 60 AS horas_no_estudio,
       ingreso_pc_sin_jovenes, ingreso_pc_sin_jovenes / 1000 AS ingreso_pc_miles,
       CASE WHEN ingreso_pc_miles + 0.01 > 0 THEN ln(ingreso_pc_miles + 0.01) END AS ln_ingreso,
       censo_pct_prepa AS pct_prepa_o_mas, censo_pct_lic AS pct_lic_o_mas,
       razon_alumnos_escuelas, ratio_ems_ent, ratio_superior_ent
FROM analytic_table
JOIN (SELECT folioviv, foliohog, numren, anio, parentesco, asis_esc FROM poblacion)
    USING (folioviv, foliohog, numren, anio)
JOIN (SELECT folioviv, anio, upm FROM viviendas) USING (folioviv, anio)
JOIN household_income_per_capita USING (folioviv, foliohog, anio)
LEFT JOIN (SELECT entidad, anio, avg(COLUMNS('^ra')) FROM oferta_educativa GROUP BY ALL) USING (entidad, anio)
