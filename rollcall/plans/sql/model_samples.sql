-- uses: design_rows
SELECT folioviv, foliohog, numren, anio, cohort, asis_esc_bin, factor, upm, features FROM design_rows
