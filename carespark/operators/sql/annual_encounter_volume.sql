-- Encounter count, cost, coverage and out-of-pocket by UTC year (as a date), class and payer name.
WITH g AS (
  SELECT CAST(date_trunc('year', timezone('UTC', e.start_time)) AS DATE) AS encounter_year, e.encounterclass,
         y.name AS payer_name, count(*) AS encounter_count,
         CAST(sum(e.total_claim_cost) * 100 AS HUGEINT) AS s, count(e.total_claim_cost) AS n,
         sum(e.total_claim_cost) AS total_claim_cost, sum(e.payer_coverage) AS total_payer_coverage,
         sum(e.total_claim_cost - e.payer_coverage) AS total_patient_oop
  FROM encounters e LEFT JOIN payers y ON lower(e.payer) = lower(y.id) GROUP BY ALL)
SELECT encounter_year, encounterclass, payer_name, CAST(encounter_count AS BIGINT) AS encounter_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_claim_cost,
       CAST(total_claim_cost AS DECIMAL(38,2)) AS total_claim_cost, CAST(total_payer_coverage AS DECIMAL(38,2)) AS total_payer_coverage,
       CAST(total_patient_oop AS DECIMAL(38,2)) AS total_patient_oop
FROM g ORDER BY encounter_year, encounter_count DESC, encounterclass NULLS LAST, payer_name NULLS LAST
