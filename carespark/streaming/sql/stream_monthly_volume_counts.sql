-- Encounter count, distinct patients and claim cost per class and UTC month.
SELECT encounterclass AS encounter_class, CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS encounter_month,
       CAST(count(*) AS BIGINT) AS encounter_count, CAST(count(DISTINCT lower(patient)) AS BIGINT) AS unique_patients,
       CAST(sum(total_claim_cost) AS DECIMAL(38,2)) AS total_claim_cost
FROM encounters GROUP BY 1, 2
