-- Claim cost statistics per peer group of non-NULL class and type.
WITH s AS (
  SELECT encounterclass AS encounter_class, description AS encounter_type, count(*) AS peer_encounter_count,
         count(total_claim_cost) AS n, CAST(sum(total_claim_cost) * 100 AS HUGEINT) AS s,
         CAST(sum(CAST(total_claim_cost * 100 AS HUGEINT) * CAST(total_claim_cost * 100 AS HUGEINT)) AS HUGEINT) AS q,
         min(total_claim_cost) AS min_cost, max(total_claim_cost) AS max_cost
  FROM encounters WHERE encounterclass IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2)
SELECT encounter_class, encounter_type, CAST(peer_encounter_count AS BIGINT) AS peer_encounter_count,
       CAST(n AS BIGINT) AS cost_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS peer_avg_cost,
       CASE WHEN n >= 2 THEN sqrt((n * q - s * s)::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) / 100.0 END AS peer_stddev_cost,
       min_cost, max_cost
FROM s
