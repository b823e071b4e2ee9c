-- Living patients with their last encounter and their open codes per table.
WITH conditions_list AS (
  SELECT patient_id, list({'code': code, 'description': description} ORDER BY code COLLATE "C") AS conditions FROM (
    SELECT lower(patient) AS patient_id, code, min(trim(description)) AS description
    FROM conditions WHERE stop_time IS NULL AND code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
medications_list AS (
  SELECT patient_id, list({'code': code, 'description': description} ORDER BY code COLLATE "C") AS medications FROM (
    SELECT lower(patient) AS patient_id, code, min(trim(description)) AS description
    FROM medications WHERE stop_time IS NULL AND code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
allergies_list AS (
  SELECT patient_id, list({'code': code, 'description': description} ORDER BY code COLLATE "C") AS allergies FROM (
    SELECT lower(patient) AS patient_id, code, min(trim(description)) AS description
    FROM allergies WHERE stop_time IS NULL AND code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
careplans_list AS (
  SELECT patient_id, list({'code': code, 'description': description} ORDER BY code COLLATE "C") AS careplans FROM (
    SELECT lower(patient) AS patient_id, code, min(trim(description)) AS description
    FROM careplans WHERE stop_time IS NULL AND code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
devices_list AS (
  SELECT patient_id, list({'code': code, 'description': description} ORDER BY code COLLATE "C") AS devices FROM (
    SELECT lower(patient) AS patient_id, code, min(trim(description)) AS description
    FROM devices WHERE stop_time IS NULL AND code IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT lower(p.id) AS patient_id, e.last_encounter,
       coalesce(conditions, []) AS conditions,
       coalesce(medications, []) AS medications,
       coalesce(allergies, []) AS allergies,
       coalesce(careplans, []) AS careplans,
       coalesce(devices, []) AS devices
FROM patients p
LEFT JOIN (SELECT lower(patient) AS patient_id, max(start_time) AS last_encounter FROM encounters GROUP BY 1) e ON e.patient_id = lower(p.id)
LEFT JOIN conditions_list ON conditions_list.patient_id = lower(p.id)
LEFT JOIN medications_list ON medications_list.patient_id = lower(p.id)
LEFT JOIN allergies_list ON allergies_list.patient_id = lower(p.id)
LEFT JOIN careplans_list ON careplans_list.patient_id = lower(p.id)
LEFT JOIN devices_list ON devices_list.patient_id = lower(p.id)
WHERE p.deathdate IS NULL
