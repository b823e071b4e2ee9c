-- Rows kept and quarantined per clinical table; a row takes the first reason that applies:
-- required column NULL, unknown patient, NULL or shared id, unparsable numeric observation.
WITH pids AS (SELECT DISTINCT lower(id) AS id FROM patients),
p AS (
  SELECT CASE WHEN id IS NULL OR birthdate IS NULL THEN 'required_null'
              WHEN count(*) OVER (PARTITION BY lower(id)) > 1 THEN 'duplicate_key' END AS reason
  FROM patients),
e AS (
  SELECT CASE WHEN id IS NULL OR start_time IS NULL OR patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient'
              WHEN count(*) OVER (PARTITION BY lower(id)) > 1 THEN 'duplicate_key' END AS reason
  FROM encounters),
f AS (
  SELECT 'conditions' AS table_name, CASE WHEN start_time IS NULL OR patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient' END AS reason FROM conditions
  UNION ALL SELECT 'medications', CASE WHEN start_time IS NULL OR patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient' END FROM medications
  UNION ALL SELECT 'procedures', CASE WHEN patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient' END FROM procedures
  UNION ALL SELECT 'observations', CASE WHEN date_time IS NULL OR patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient'
              WHEN type = 'numeric' AND value IS NOT NULL
                   AND NOT regexp_full_match(value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              THEN 'unparsable_value' END FROM observations
  UNION ALL SELECT 'immunizations', CASE WHEN date_time IS NULL OR patient IS NULL THEN 'required_null'
              WHEN lower(patient) NOT IN (SELECT id FROM pids) THEN 'unknown_patient' END FROM immunizations),
a AS (
  SELECT 'patients' AS table_name, reason FROM p UNION ALL SELECT 'encounters', reason FROM e UNION ALL SELECT * FROM f)
SELECT table_name, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_quarantined
FROM a GROUP BY 1
