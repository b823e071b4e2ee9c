-- Encounter and medication cost and coverage per payer name; unknown payers form the NULL group.
WITH e AS (
  SELECT y.name AS payer_name, count(*) AS encounter_count, sum(x.total_claim_cost) AS encounter_cost,
         sum(x.payer_coverage) AS encounter_coverage
  FROM encounters x LEFT JOIN payers y ON lower(x.payer) = lower(y.id) GROUP BY 1),
m AS (
  SELECT y.name AS payer_name, count(*) AS prescription_count, sum(x.totalcost) AS medication_cost,
         sum(x.payer_coverage) AS medication_coverage
  FROM medications x LEFT JOIN payers y ON lower(x.payer) = lower(y.id) GROUP BY 1)
SELECT coalesce(e.payer_name, m.payer_name) AS payer_name, CAST(coalesce(e.encounter_count, 0) AS BIGINT) AS encounter_count,
       CAST(e.encounter_cost AS DECIMAL(38,2)) AS encounter_cost, CAST(e.encounter_coverage AS DECIMAL(38,2)) AS encounter_coverage,
       CAST(coalesce(m.prescription_count, 0) AS BIGINT) AS prescription_count,
       CAST(m.medication_cost AS DECIMAL(38,2)) AS medication_cost, CAST(m.medication_coverage AS DECIMAL(38,2)) AS medication_coverage
FROM e FULL JOIN m ON e.payer_name IS NOT DISTINCT FROM m.payer_name
