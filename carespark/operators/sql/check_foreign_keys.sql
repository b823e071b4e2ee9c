-- Child rows whose non-NULL reference matches no parent id, ignoring letter case, per declared reference.
WITH refs AS (
  SELECT 'providers' AS child_table, 'organization' AS child_column, 'organizations' AS parent_table, lower(organization) AS v FROM providers
  UNION ALL SELECT 'encounters', 'patient', 'patients', lower(patient) FROM encounters
  UNION ALL SELECT 'encounters', 'organization', 'organizations', lower(organization) FROM encounters
  UNION ALL SELECT 'encounters', 'provider', 'providers', lower(provider) FROM encounters
  UNION ALL SELECT 'encounters', 'payer', 'payers', lower(payer) FROM encounters
  UNION ALL SELECT 'conditions', 'patient', 'patients', lower(patient) FROM conditions
  UNION ALL SELECT 'conditions', 'encounter', 'encounters', lower(encounter) FROM conditions
  UNION ALL SELECT 'medications', 'patient', 'patients', lower(patient) FROM medications
  UNION ALL SELECT 'medications', 'encounter', 'encounters', lower(encounter) FROM medications
  UNION ALL SELECT 'medications', 'payer', 'payers', lower(payer) FROM medications
  UNION ALL SELECT 'procedures', 'patient', 'patients', lower(patient) FROM procedures
  UNION ALL SELECT 'procedures', 'encounter', 'encounters', lower(encounter) FROM procedures
  UNION ALL SELECT 'observations', 'patient', 'patients', lower(patient) FROM observations
  UNION ALL SELECT 'observations', 'encounter', 'encounters', lower(encounter) FROM observations
  UNION ALL SELECT 'immunizations', 'patient', 'patients', lower(patient) FROM immunizations
  UNION ALL SELECT 'immunizations', 'encounter', 'encounters', lower(encounter) FROM immunizations),
parents AS (
  SELECT 'organizations' AS parent_table, lower(id) AS v FROM organizations
  UNION ALL SELECT 'providers', lower(id) FROM providers
  UNION ALL SELECT 'payers', lower(id) FROM payers
  UNION ALL SELECT 'patients', lower(id) FROM patients
  UNION ALL SELECT 'encounters', lower(id) FROM encounters),
r AS (
  SELECT child_table, child_column, parent_table,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM parents p WHERE p.parent_table = refs.parent_table AND p.v = refs.v)) AS orphan_rows
  FROM refs GROUP BY 1, 2, 3)
SELECT child_table, child_column, parent_table, CAST(orphan_rows AS BIGINT) AS orphan_rows, orphan_rows = 0 AS passed FROM r
