-- The raw encounters table after ingesting the stream: the first arrival of each lower-cased id.
SELECT encounter_id, start_time, stop_time, patient_id, organization_id, provider_id, payer_id, encounter_class, code,
       description, base_encounter_cost, total_claim_cost, payer_coverage, reason_code, reason_description
FROM (
  SELECT lower(id) AS encounter_id, start_time, stop_time, lower(patient) AS patient_id, lower(organization) AS organization_id,
         lower(provider) AS provider_id, lower(payer) AS payer_id, encounterclass AS encounter_class, code, description,
         base_encounter_cost, total_claim_cost, payer_coverage, reasoncode AS reason_code, reasondescription AS reason_description,
         row_number() OVER (PARTITION BY lower(id) ORDER BY pos) AS k
  FROM (SELECT *, row_number() OVER () AS pos FROM encounters))
WHERE k = 1
