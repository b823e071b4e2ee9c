-- Staging view of procedures with renamed keys, code and reason columns.
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, code AS snomed_code, description,
       start_time, stop_time, reasoncode AS reason_code, reasondescription AS reason_description, base_cost
FROM procedures
