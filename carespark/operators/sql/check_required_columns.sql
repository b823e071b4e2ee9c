-- NULL rows of every required raw column.
WITH r AS (
  SELECT 'organizations' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM organizations
  UNION ALL SELECT 'organizations', 'name', count(*) FILTER (WHERE name IS NULL) FROM organizations
  UNION ALL SELECT 'providers', 'id', count(*) FILTER (WHERE id IS NULL) FROM providers
  UNION ALL SELECT 'providers', 'name', count(*) FILTER (WHERE name IS NULL) FROM providers
  UNION ALL SELECT 'payers', 'id', count(*) FILTER (WHERE id IS NULL) FROM payers
  UNION ALL SELECT 'payers', 'name', count(*) FILTER (WHERE name IS NULL) FROM payers
  UNION ALL SELECT 'patients', 'id', count(*) FILTER (WHERE id IS NULL) FROM patients
  UNION ALL SELECT 'patients', 'birthdate', count(*) FILTER (WHERE birthdate IS NULL) FROM patients
  UNION ALL SELECT 'encounters', 'id', count(*) FILTER (WHERE id IS NULL) FROM encounters
  UNION ALL SELECT 'encounters', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM encounters
  UNION ALL SELECT 'encounters', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM encounters
  UNION ALL SELECT 'conditions', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM conditions
  UNION ALL SELECT 'conditions', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM conditions
  UNION ALL SELECT 'medications', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM medications
  UNION ALL SELECT 'medications', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM medications
  UNION ALL SELECT 'procedures', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM procedures
  UNION ALL SELECT 'observations', 'date_time', count(*) FILTER (WHERE date_time IS NULL) FROM observations
  UNION ALL SELECT 'observations', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM observations
  UNION ALL SELECT 'immunizations', 'date_time', count(*) FILTER (WHERE date_time IS NULL) FROM immunizations
  UNION ALL SELECT 'immunizations', 'patient', count(*) FILTER (WHERE patient IS NULL) FROM immunizations)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM r
