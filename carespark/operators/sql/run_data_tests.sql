-- The eleven declared data tests of the staging views and their failure counts.
WITH r AS (
  SELECT 'stg_patients' AS model, 'patient_id' AS column_name, 'unique' AS test,
         (SELECT count(*) FROM (SELECT lower(id) FROM patients WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_patients', 'patient_id', 'not_null', (SELECT count(*) FROM patients WHERE id IS NULL)
  UNION ALL SELECT 'stg_patients', 'gender', 'not_null', (SELECT count(*) FROM patients WHERE gender IS NULL)
  UNION ALL SELECT 'stg_patients', 'birthdate', 'not_null', (SELECT count(*) FROM patients WHERE birthdate IS NULL)
  UNION ALL SELECT 'stg_encounters', 'encounter_id', 'unique',
         (SELECT count(*) FROM (SELECT lower(id) FROM encounters WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_encounters', 'encounter_id', 'not_null', (SELECT count(*) FROM encounters WHERE id IS NULL)
  UNION ALL SELECT 'stg_encounters', 'patient_id', 'not_null', (SELECT count(*) FROM encounters WHERE patient IS NULL)
  UNION ALL SELECT 'stg_conditions', 'patient_id', 'not_null', (SELECT count(*) FROM conditions WHERE patient IS NULL)
  UNION ALL SELECT 'stg_medications', 'patient_id', 'not_null', (SELECT count(*) FROM medications WHERE patient IS NULL)
  UNION ALL SELECT 'stg_procedures', 'patient_id', 'not_null', (SELECT count(*) FROM procedures WHERE patient IS NULL)
  UNION ALL SELECT 'stg_observations', 'patient_id', 'not_null', (SELECT count(*) FROM observations WHERE patient IS NULL))
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
