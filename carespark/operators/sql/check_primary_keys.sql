-- NULL ids, repeated lower-cased ids and rows holding a repeated id, per keyed table.
WITH k AS (
  SELECT 'organizations' AS table_name, lower(id) AS k FROM organizations
  UNION ALL SELECT 'providers', lower(id) FROM providers
  UNION ALL SELECT 'payers', lower(id) FROM payers
  UNION ALL SELECT 'patients', lower(id) FROM patients
  UNION ALL SELECT 'encounters', lower(id) FROM encounters),
c AS (SELECT table_name, k, count(*) AS c FROM k GROUP BY 1, 2),
r AS (
  SELECT table_name,
         coalesce(sum(c) FILTER (WHERE k IS NULL), 0) AS null_keys,
         count(*) FILTER (WHERE k IS NOT NULL AND c > 1) AS repeated_keys,
         coalesce(sum(c) FILTER (WHERE k IS NOT NULL AND c > 1), 0) AS rows_with_repeated_key
  FROM c GROUP BY 1)
SELECT table_name, CAST(null_keys AS BIGINT) AS null_keys, CAST(repeated_keys AS BIGINT) AS repeated_keys,
       CAST(rows_with_repeated_key AS BIGINT) AS rows_with_repeated_key,
       null_keys = 0 AND repeated_keys = 0 AND rows_with_repeated_key = 0 AS passed
FROM r
