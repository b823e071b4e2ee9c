-- Encounters whose payer did not cover the patient in that year, with the payers that did.
WITH s AS (
  SELECT lower(patient) AS patient_id, start_year, end_year, lower(payer) AS payer FROM payer_transitions
  UNION ALL
  SELECT lower(patient), start_year, end_year, lower(secondary_payer) FROM payer_transitions),
e AS (
  SELECT lower(id) AS encounter_id, lower(patient) AS patient_id, lower(payer) AS payer_id, start_time,
         year(timezone('UTC', start_time)) AS y
  FROM encounters WHERE payer IS NOT NULL),
r AS (
  SELECT encounter_id, e.patient_id, payer_id, start_time,
         coalesce(list_sort(list(DISTINCT s.payer) FILTER (WHERE s.payer IS NOT NULL)), []) AS payers_on_record
  FROM e LEFT JOIN s ON s.patient_id = e.patient_id AND e.y BETWEEN s.start_year AND coalesce(s.end_year, e.y)
  GROUP BY encounter_id, e.patient_id, payer_id, start_time)
SELECT * FROM r WHERE NOT list_contains(payers_on_record, payer_id)
