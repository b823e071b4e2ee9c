-- What is charged, paid, adjusted and open per claim.
SELECT lower(claim_id) AS claim_id, count(*) AS transaction_count,
       coalesce(sum(amount) FILTER (WHERE type = 'CHARGE'), 0) AS charged,
       coalesce(sum(payments) FILTER (WHERE type = 'PAYMENT'), 0) AS paid,
       coalesce(sum(adjustments) FILTER (WHERE type = 'ADJUSTMENT'), 0) AS adjusted,
       coalesce(sum(amount) FILTER (WHERE type = 'CHARGE'), 0) - coalesce(sum(payments) FILTER (WHERE type = 'PAYMENT'), 0)
         - coalesce(sum(adjustments) FILTER (WHERE type = 'ADJUSTMENT'), 0) AS balance
FROM claims_transactions WHERE claim_id IS NOT NULL GROUP BY 1
