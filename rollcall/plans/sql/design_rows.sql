-- The complete rows of each sample, with the names and the values of its terms.
-- uses: trimmed_members
SELECT *,
       ['Intercept', 'discapacidad', 'horas_no_estudio', 'ln_ingreso', 'internet', 'hombre', 'edad', 'indigena',
           'urbano',
        'tot_integ_num', 'razon_alumnos_escuelas']
           || if(cohort = '15-17', ['ratio_ems_ent', 'pct_prepa_o_mas'], ['ratio_superior_ent', 'pct_lic_o_mas'])
           || ['escolaridad_padres=' || x FOR x IN schooling_levels] || ['region=' || x FOR x IN region_levels]
               AS terms,
       numeric_values || [(escolaridad_padres = x)::DOUBLE FOR x IN schooling_levels]
           || [(region = x)::DOUBLE FOR x IN region_levels] AS features
FROM (
    SELECT *, list_sort(list(DISTINCT escolaridad_padres) OVER (PARTITION BY anio, cohort))[2:] AS schooling_levels,
           list_sort(list(DISTINCT region) OVER (PARTITION BY anio, cohort))[2:] AS region_levels
    FROM (
        SELECT *,
               [1, discapacidad, horas_no_estudio, ln_ingreso, internet, hombre, edad, indigena, urbano, tot_integ_num,
                razon_alumnos_escuelas]
                   || if(cohort = '15-17', [ratio_ems_ent, pct_prepa_o_mas], [ratio_superior_ent, pct_lic_o_mas])
                       AS numeric_values
        FROM trimmed_members
    )
    WHERE upm IS NOT NULL AND factor >= 0 AND list_count(numeric_values) = len(numeric_values)
)
