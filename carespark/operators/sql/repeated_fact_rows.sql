-- Exact repeated rows per keyless fact table (all columns equal, NULL equal to NULL).
WITH c AS (
  SELECT 'conditions' AS table_name, c FROM (SELECT *, count(*) AS c FROM conditions GROUP BY ALL)
  UNION ALL SELECT 'medications', c FROM (SELECT *, count(*) AS c FROM medications GROUP BY ALL)
  UNION ALL SELECT 'procedures', c FROM (SELECT *, count(*) AS c FROM procedures GROUP BY ALL)
  UNION ALL SELECT 'observations', c FROM (SELECT *, count(*) AS c FROM observations GROUP BY ALL)
  UNION ALL SELECT 'immunizations', c FROM (SELECT *, count(*) AS c FROM immunizations GROUP BY ALL))
SELECT table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows, CAST(max(c) AS BIGINT) AS max_copies
FROM c GROUP BY 1
