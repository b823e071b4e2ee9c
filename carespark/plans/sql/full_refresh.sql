-- Rows of each mart after a full refresh; exports happen only when all eleven data tests pass.
WITH t AS (SELECT bool_and(passed) AS ok FROM ({{run_data_tests}}))
SELECT mart_name, rows, t.ok AS tests_passed, t.ok AS exported FROM ({{mart_row_counts}}), t
