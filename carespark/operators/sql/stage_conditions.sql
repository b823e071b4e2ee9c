-- Staging view of conditions: active flag and days from onset to resolution.
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, code AS snomed_code, description,
       start_time AS onset_date, stop_time AS resolved_date, stop_time IS NULL AS is_active,
       CAST(stop_time - start_time AS INTEGER) AS duration_days
FROM conditions
