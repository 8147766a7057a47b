-- uses: person_base, household_geography, household_schooling, person_money, peer_wages, state_indicators
SELECT p.* EXCLUDE (parentesco, edo_conyug, tipoesc, otorg_b),
       region, entidad, ambito, tiene_internet, factor, est_socio, tot_integ,
       escolaridad_jefe, escolaridad_conyuge, ingreso_monetario, ingreso_salarial, gasto_no_monetario,
       list_sum([0, ingreso_monetario, gasto_no_monetario]) AS ingreso_total_bruto,
       salario_secundaria_15_17, salario_prepa_18_24, s.* EXCLUDE (entidad)
FROM person_base p
JOIN household_geography USING (folioviv, foliohog, anio)
JOIN household_schooling USING (folioviv, foliohog, anio)
LEFT JOIN person_money USING (folioviv, foliohog, numren, anio)
LEFT JOIN peer_wages USING (entidad, anio)
LEFT JOIN state_indicators s(
    entidad, censo_ingreso_juv_media, censo_ingreso_adul_lic, censo_ratio_sacrificio, censo_ingreso_ent_promedio,
    censo_tasa_desempleo, censo_pct_secundaria, censo_pct_prepa, censo_pct_lic, censo_tasa_informalidad
) USING (entidad)
