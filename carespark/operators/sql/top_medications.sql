-- The 50 drugs with the most distinct patients, with prescriptions, cost and cost-weighted coverage.
WITH g AS (
  SELECT description AS medication, code, count(DISTINCT lower(patient)) AS unique_patients, count(*) AS prescription_count,
         CAST(sum(totalcost) * 100 AS HUGEINT) AS s, count(totalcost) AS n, sum(totalcost) AS total_cost,
         sum(payer_coverage) AS total_payer_coverage,
         CAST(sum(payer_coverage) * 100 AS HUGEINT) * 1000 AS num, CAST(sum(totalcost) * 100 AS HUGEINT) AS den
  FROM medications GROUP BY 1, 2)
SELECT medication, code, CAST(unique_patients AS BIGINT) AS unique_patients, CAST(prescription_count AS BIGINT) AS prescription_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_total_cost,
       CAST(total_cost AS DECIMAL(38,2)) AS total_cost, CAST(total_payer_coverage AS DECIMAL(38,2)) AS total_payer_coverage,
       CASE WHEN den = 0 OR den IS NULL OR num IS NULL THEN NULL
            ELSE CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,1)) END AS payer_coverage_pct
FROM g ORDER BY unique_patients DESC, medication NULLS LAST, code NULLS LAST LIMIT 50
