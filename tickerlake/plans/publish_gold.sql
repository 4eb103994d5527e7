-- Rows per published serving table.
SELECT * FROM ${table_row_counts}
