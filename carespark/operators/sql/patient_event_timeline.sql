-- One row per clinical event of the six clinical tables.
SELECT lower(patient) AS patient_id, start_time AS event_time, 'encounter' AS event_kind, lower(id) AS encounter_id, code, description FROM encounters
UNION ALL SELECT lower(patient), CAST(start_time AS TIMESTAMPTZ), 'condition', lower(encounter), code, description FROM conditions
UNION ALL SELECT lower(patient), start_time, 'medication', lower(encounter), code, description FROM medications
UNION ALL SELECT lower(patient), start_time, 'procedure', lower(encounter), code, description FROM procedures
UNION ALL SELECT lower(patient), date_time, 'observation', lower(encounter), code, description FROM observations
UNION ALL SELECT lower(patient), date_time, 'immunization', lower(encounter), CAST(code AS VARCHAR), description FROM immunizations
