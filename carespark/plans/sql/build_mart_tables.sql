-- Rows of each rebuilt mart table.
SELECT mart_name, rows FROM ({{mart_row_counts}})
