-- uses: census_income_indicators, census_education_shares, census_labor_rates
SELECT entidad, ingreso_juv_media, ingreso_adul_lic,
       ingreso_juv_media / nullif(ingreso_adul_lic, 0) AS ratio_sacrificio_crudo, ingreso_ent_promedio,
       tasa_desempleo_ent, pct_secundaria, pct_prepa_o_mas, pct_lic_o_mas, tasa_cuenta_propia_ent
FROM census_income_indicators
LEFT JOIN census_education_shares USING (entidad)
LEFT JOIN census_labor_rates USING (entidad)
WHERE young_earners > 0
