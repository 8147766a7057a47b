-- uses: line_outcomes
SELECT line_id, file_path, table_name, reason, line_text FROM line_outcomes WHERE reason IS NOT NULL
