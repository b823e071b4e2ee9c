-- Data rows exported per mart: equal to the mart's row count.
SELECT mart_name, rows AS rows_exported FROM ({{mart_row_counts}})
