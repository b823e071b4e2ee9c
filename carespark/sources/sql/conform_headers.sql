-- Header mapping for landing files whose headers are the declared columns in reverse order, upper-cased,
-- with START / STOP / DATE for the time columns, an extra EXTRA_NOTE header and the last column left out.
WITH c AS (
  SELECT table_name, column_name, ordinal_position AS pos, max(ordinal_position) OVER (PARTITION BY table_name) AS n
  FROM information_schema.columns
  WHERE table_name IN ('organizations', 'providers', 'payers', 'patients', 'encounters', 'conditions',
                       'medications', 'procedures', 'observations', 'immunizations'))
SELECT table_name,
       CASE column_name WHEN 'start_time' THEN 'START' WHEN 'stop_time' THEN 'STOP' WHEN 'date_time' THEN 'DATE'
            ELSE upper(column_name) END AS source_header,
       column_name AS target_column, CAST(n - pos AS INTEGER) AS position
FROM c WHERE pos < n
UNION ALL SELECT DISTINCT table_name, 'EXTRA_NOTE', NULL, CAST(n AS INTEGER) FROM c
UNION ALL SELECT table_name, NULL, column_name, NULL FROM c WHERE pos = n
