-- Each encounter's recorded cost and coverage beside what its claims billed and the insurer paid.
WITH t AS (
  SELECT lower(c.appointment_id) AS encounter_id,
         sum(CASE WHEN t.type = 'CHARGE' THEN t.amount END) AS billed,
         sum(CASE WHEN t.type = 'PAYMENT' AND t.method = 'ECHECK' THEN t.payments END) AS paid
  FROM claims AS c JOIN claims_transactions AS t ON lower(t.claim_id) = lower(c.id) GROUP BY 1),
c AS (SELECT lower(appointment_id) AS encounter_id, count(*) AS n FROM claims GROUP BY 1),
r AS (
  SELECT lower(e.id) AS encounter_id, coalesce(c.n, 0) AS claim_count, e.total_claim_cost AS recorded_cost,
         e.payer_coverage AS recorded_coverage, coalesce(t.billed, 0) AS billed_amount, coalesce(t.paid, 0) AS insurer_paid
  FROM encounters AS e LEFT JOIN c ON c.encounter_id = lower(e.id) LEFT JOIN t ON t.encounter_id = lower(e.id))
SELECT *, billed_amount - recorded_cost AS cost_difference, insurer_paid - recorded_coverage AS coverage_difference,
       CASE WHEN claim_count = 0 THEN 'unbilled' WHEN claim_count > 1 THEN 'repeated'
            WHEN recorded_cost IS NULL OR recorded_coverage IS NULL THEN 'unknown'
            WHEN billed_amount = recorded_cost AND insurer_paid = recorded_coverage THEN 'matched'
            ELSE 'differs' END AS status
FROM r
