-- Rows loaded per table from the landing CSVs (an empty text field loads as NULL). A table is rejected whole
-- (0 rows) when it has a NULL or repeated key, a NULL required value or a reference to no loaded parent row;
-- parents load first, so a rejected parent leaves its children's references unresolved.
WITH org AS (SELECT lower(nullif(id, '')) AS id, nullif(name, '') AS name FROM organizations),
org_ok AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR name IS NULL) = 0
                  AND count(DISTINCT id) = count(id) AS ok FROM org),
org_ids AS (SELECT id FROM org WHERE (SELECT ok FROM org_ok)),
prov AS (SELECT lower(nullif(id, '')) AS id, nullif(name, '') AS name, lower(nullif(organization, '')) AS organization FROM providers),
prov_ok AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR name IS NULL
                  OR (organization IS NOT NULL AND organization NOT IN (SELECT id FROM org_ids))) = 0
                  AND count(DISTINCT id) = count(id) AS ok FROM prov),
prov_ids AS (SELECT id FROM prov WHERE (SELECT ok FROM prov_ok)),
pay AS (SELECT lower(nullif(id, '')) AS id, nullif(name, '') AS name FROM payers),
pay_ok AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR name IS NULL) = 0
                  AND count(DISTINCT id) = count(id) AS ok FROM pay),
pay_ids AS (SELECT id FROM pay WHERE (SELECT ok FROM pay_ok)),
pat AS (SELECT lower(nullif(id, '')) AS id, birthdate FROM patients),
pat_ok AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR birthdate IS NULL) = 0
                  AND count(DISTINCT id) = count(id) AS ok FROM pat),
pat_ids AS (SELECT id FROM pat WHERE (SELECT ok FROM pat_ok)),
enc AS (SELECT lower(nullif(id, '')) AS id, start_time, lower(nullif(patient, '')) AS patient,
               lower(nullif(organization, '')) AS organization, lower(nullif(provider, '')) AS provider,
               lower(nullif(payer, '')) AS payer FROM encounters),
enc_ok AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR start_time IS NULL OR patient IS NULL
                  OR patient NOT IN (SELECT id FROM pat_ids)
                  OR (organization IS NOT NULL AND organization NOT IN (SELECT id FROM org_ids))
                  OR (provider IS NOT NULL AND provider NOT IN (SELECT id FROM prov_ids))
                  OR (payer IS NOT NULL AND payer NOT IN (SELECT id FROM pay_ids))) = 0
                  AND count(DISTINCT id) = count(id) AS ok FROM enc),
enc_ids AS (SELECT id FROM enc WHERE (SELECT ok FROM enc_ok)),
facts AS (
  SELECT 'conditions' AS t, start_time IS NULL AS missing, lower(nullif(patient, '')) AS patient,
         lower(nullif(encounter, '')) AS encounter, NULL AS payer FROM conditions
  UNION ALL SELECT 'medications', start_time IS NULL, lower(nullif(patient, '')), lower(nullif(encounter, '')), lower(nullif(payer, '')) FROM medications
  UNION ALL SELECT 'procedures', false, lower(nullif(patient, '')), lower(nullif(encounter, '')), NULL FROM procedures
  UNION ALL SELECT 'observations', date_time IS NULL, lower(nullif(patient, '')), lower(nullif(encounter, '')), NULL FROM observations
  UNION ALL SELECT 'immunizations', date_time IS NULL, lower(nullif(patient, '')), lower(nullif(encounter, '')), NULL FROM immunizations),
fact_ok AS (
  SELECT t, count(*) AS n, count(*) FILTER (WHERE missing OR patient IS NULL OR patient NOT IN (SELECT id FROM pat_ids)
              OR (encounter IS NOT NULL AND encounter NOT IN (SELECT id FROM enc_ids))
              OR (payer IS NOT NULL AND payer NOT IN (SELECT id FROM pay_ids))) = 0 AS ok
  FROM facts GROUP BY t),
r AS (
  SELECT 'organizations' AS table_name, n, ok FROM org_ok
  UNION ALL SELECT 'providers', n, ok FROM prov_ok
  UNION ALL SELECT 'payers', n, ok FROM pay_ok
  UNION ALL SELECT 'patients', n, ok FROM pat_ok
  UNION ALL SELECT 'encounters', n, ok FROM enc_ok
  UNION ALL SELECT t, n, ok FROM fact_ok)
SELECT table_name, CAST(CASE WHEN ok THEN n ELSE 0 END AS BIGINT) AS rows_loaded FROM r
