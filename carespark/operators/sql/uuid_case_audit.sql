-- Non-NULL, non-canonical and lower-case-fixable UUID values per id and reference column.
WITH v AS (
  SELECT 'organizations' AS table_name, 'id' AS column_name, id AS v FROM organizations
  UNION ALL SELECT 'providers', 'id', id FROM providers
  UNION ALL SELECT 'providers', 'organization', organization FROM providers
  UNION ALL SELECT 'payers', 'id', id FROM payers
  UNION ALL SELECT 'patients', 'id', id FROM patients
  UNION ALL SELECT 'encounters', 'id', id FROM encounters
  UNION ALL SELECT 'encounters', 'patient', patient FROM encounters
  UNION ALL SELECT 'encounters', 'organization', organization FROM encounters
  UNION ALL SELECT 'encounters', 'provider', provider FROM encounters
  UNION ALL SELECT 'encounters', 'payer', payer FROM encounters
  UNION ALL SELECT 'conditions', 'patient', patient FROM conditions
  UNION ALL SELECT 'conditions', 'encounter', encounter FROM conditions
  UNION ALL SELECT 'medications', 'patient', patient FROM medications
  UNION ALL SELECT 'medications', 'encounter', encounter FROM medications
  UNION ALL SELECT 'medications', 'payer', payer FROM medications
  UNION ALL SELECT 'procedures', 'patient', patient FROM procedures
  UNION ALL SELECT 'procedures', 'encounter', encounter FROM procedures
  UNION ALL SELECT 'observations', 'patient', patient FROM observations
  UNION ALL SELECT 'observations', 'encounter', encounter FROM observations
  UNION ALL SELECT 'immunizations', 'patient', patient FROM immunizations
  UNION ALL SELECT 'immunizations', 'encounter', encounter FROM immunizations),
f AS (
  SELECT table_name, column_name, v,
         NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS bad,
         regexp_full_match(lower(v), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS fixable
  FROM v)
SELECT table_name, column_name, CAST(count(v) AS BIGINT) AS non_null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND bad) AS BIGINT) AS non_canonical_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND bad AND fixable) AS BIGINT) AS fixable_rows
FROM f GROUP BY 1, 2
