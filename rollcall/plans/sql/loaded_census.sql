-- uses: loaded_census_lines
SELECT * EXCLUDE (line_id) FROM loaded_census_lines
