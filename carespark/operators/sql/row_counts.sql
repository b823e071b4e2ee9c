-- Rows per raw table.
SELECT 'organizations' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM organizations
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'payers', count(*) FROM payers
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'immunizations', count(*) FROM immunizations
