-- Patients with both an active and a resolved episode of the same condition code.
SELECT lower(patient) AS patient_id, code AS snomed_code,
       CAST(count(*) FILTER (WHERE stop_time IS NULL) AS BIGINT) AS active_episodes,
       CAST(count(*) FILTER (WHERE stop_time IS NOT NULL) AS BIGINT) AS resolved_episodes,
       min(start_time) AS first_onset
FROM conditions WHERE code IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE stop_time IS NULL) > 0 AND count(*) FILTER (WHERE stop_time IS NOT NULL) > 0
