-- Per-patient encounter totals over all encounters: the summary after the second batch is merged in.
SELECT lower(patient) AS patient_id, CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(38,2)) AS lifetime_claim_cost,
       CAST(coalesce(sum(total_claim_cost - payer_coverage), 0) AS DECIMAL(38,2)) AS lifetime_oop,
       CAST(timezone('UTC', min(start_time)) AS DATE) AS first_encounter_date,
       CAST(timezone('UTC', max(start_time)) AS DATE) AS last_encounter_date
FROM encounters GROUP BY 1
