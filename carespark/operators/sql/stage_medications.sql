-- Staging view of medications: active flag, patient cost, coverage percent to 1 place (halves away from zero).
WITH m AS (
  SELECT *, CAST(payer_coverage * 100 AS HUGEINT) * 1000 AS num, CAST(totalcost * 100 AS HUGEINT) AS den
  FROM medications)
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, lower(payer) AS payer_id,
       code AS rxnorm_code, description, start_time, stop_time, reasoncode AS reason_code,
       reasondescription AS reason_description, base_cost, payer_coverage, totalcost AS total_cost, dispenses,
       stop_time IS NULL AS is_active,
       CAST(totalcost - payer_coverage AS DECIMAL(11,2)) AS patient_cost,
       CASE WHEN den = 0 OR num IS NULL OR den IS NULL THEN NULL
            ELSE CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(36,0)) * 0.1
                      AS DECIMAL(38,1)) END AS payer_coverage_pct
FROM m
