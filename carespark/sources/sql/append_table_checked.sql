-- The same rows re-sent as one batch: keyed tables clash with their own ids and are refused whole;
-- keyless fact tables double unless the batch has a NULL required value or an unresolved reference.
WITH cnt AS (
  SELECT 'organizations' AS table_name, count(*) AS n, count(*) FILTER (WHERE id IS NULL OR name IS NULL) AS bad FROM organizations
  UNION ALL SELECT 'providers', count(*), count(*) FILTER (WHERE id IS NULL OR name IS NULL OR (organization IS NOT NULL AND lower(organization) NOT IN (SELECT lower(id) FROM organizations))) FROM providers
  UNION ALL SELECT 'payers', count(*), count(*) FILTER (WHERE id IS NULL OR name IS NULL) FROM payers
  UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE id IS NULL OR birthdate IS NULL) FROM patients
  UNION ALL SELECT 'encounters', count(*), count(*) FILTER (WHERE id IS NULL OR start_time IS NULL OR patient IS NULL
      OR (lower(patient) NOT IN (SELECT lower(id) FROM patients))
      OR (organization IS NOT NULL AND lower(organization) NOT IN (SELECT lower(id) FROM organizations))
      OR (provider IS NOT NULL AND lower(provider) NOT IN (SELECT lower(id) FROM providers))
      OR (payer IS NOT NULL AND lower(payer) NOT IN (SELECT lower(id) FROM payers))) FROM encounters
  UNION ALL SELECT 'conditions', count(*), count(*) FILTER (WHERE start_time IS NULL OR patient IS NULL
      OR lower(patient) NOT IN (SELECT lower(id) FROM patients)
      OR (encounter IS NOT NULL AND lower(encounter) NOT IN (SELECT lower(id) FROM encounters))) FROM conditions
  UNION ALL SELECT 'medications', count(*), count(*) FILTER (WHERE start_time IS NULL OR patient IS NULL
      OR lower(patient) NOT IN (SELECT lower(id) FROM patients)
      OR (encounter IS NOT NULL AND lower(encounter) NOT IN (SELECT lower(id) FROM encounters))
      OR (payer IS NOT NULL AND lower(payer) NOT IN (SELECT lower(id) FROM payers))) FROM medications
  UNION ALL SELECT 'procedures', count(*), count(*) FILTER (WHERE patient IS NULL
      OR lower(patient) NOT IN (SELECT lower(id) FROM patients)
      OR (encounter IS NOT NULL AND lower(encounter) NOT IN (SELECT lower(id) FROM encounters))) FROM procedures
  UNION ALL SELECT 'observations', count(*), count(*) FILTER (WHERE date_time IS NULL OR patient IS NULL
      OR lower(patient) NOT IN (SELECT lower(id) FROM patients)
      OR (encounter IS NOT NULL AND lower(encounter) NOT IN (SELECT lower(id) FROM encounters))) FROM observations
  UNION ALL SELECT 'immunizations', count(*), count(*) FILTER (WHERE date_time IS NULL OR patient IS NULL
      OR lower(patient) NOT IN (SELECT lower(id) FROM patients)
      OR (encounter IS NOT NULL AND lower(encounter) NOT IN (SELECT lower(id) FROM encounters))) FROM immunizations),
r AS (
  SELECT table_name, n,
         bad > 0 OR (table_name IN ('organizations', 'providers', 'payers', 'patients', 'encounters') AND n > 0) AS rejected
  FROM cnt)
SELECT table_name, CAST(n AS BIGINT) AS rows_before, CAST(CASE WHEN rejected THEN n ELSE 2 * n END AS BIGINT) AS rows_after, rejected
FROM r
