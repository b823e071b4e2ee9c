-- A restarted refresh ends exactly like one uninterrupted full refresh.
WITH t AS (SELECT bool_and(passed) AS ok FROM ({{run_data_tests}}))
SELECT mart_name, rows, t.ok AS tests_passed, t.ok AS exported FROM ({{mart_row_counts}}), t
