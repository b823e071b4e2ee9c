-- Staging view of encounters: lower-cased keys, out-of-pocket cost, hours, UTC month and year.
SELECT lower(id) AS encounter_id, lower(patient) AS patient_id, lower(organization) AS organization_id,
       lower(provider) AS provider_id, lower(payer) AS payer_id, start_time, stop_time,
       encounterclass AS encounter_class, code, description, reasoncode AS reason_code,
       reasondescription AS reason_description, base_encounter_cost, total_claim_cost, payer_coverage,
       CAST(total_claim_cost - payer_coverage AS DECIMAL(11,2)) AS patient_oop,
       (epoch_us(stop_time) - epoch_us(start_time)) / 3600000000.0 AS duration_hours,
       CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS encounter_month,
       CAST(year(timezone('UTC', start_time)) AS INTEGER) AS encounter_year
FROM encounters
