-- uses: declared_columns
SELECT *, 0::BIGINT AS row_count FROM declared_columns
