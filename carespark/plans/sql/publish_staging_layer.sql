-- Rows of each staging view: every raw row is kept.
SELECT 'stg_patients' AS view_name, CAST(count(*) AS BIGINT) AS rows FROM patients
UNION ALL SELECT 'stg_encounters', count(*) FROM encounters
UNION ALL SELECT 'stg_conditions', count(*) FROM conditions
UNION ALL SELECT 'stg_medications', count(*) FROM medications
UNION ALL SELECT 'stg_procedures', count(*) FROM procedures
UNION ALL SELECT 'stg_observations', count(*) FROM observations
