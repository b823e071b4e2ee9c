-- Encounters whose cost is 3 or more sample deviations from the costs of earlier rows (file order) of the same
-- class and type, with at least 10 such earlier costs; tested exactly on integer cent moments.
WITH o AS (SELECT *, row_number() OVER () AS pos FROM encounters),
p AS (SELECT *, CAST(total_claim_cost * 100 AS HUGEINT) AS x FROM o
      WHERE encounterclass IS NOT NULL AND description IS NOT NULL AND total_claim_cost IS NOT NULL),
w AS (SELECT *, count(x) OVER win AS n, CAST(coalesce(sum(x) OVER win, 0) AS HUGEINT) AS s,
             CAST(coalesce(sum(x * x) OVER win, 0) AS HUGEINT) AS q
      FROM p WINDOW win AS (PARTITION BY encounterclass, description ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
v AS (SELECT *, n * q - s * s AS v FROM w)
SELECT lower(id) AS encounter_id, encounterclass AS encounter_class, description AS encounter_type, total_claim_cost,
       CAST(n AS BIGINT) AS baseline_count,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS baseline_mean,
       (x::DOUBLE - s::DOUBLE / n::DOUBLE) / sqrt(v::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) AS z_score
FROM v WHERE n >= 10 AND v > 0 AND (n * x - s) * (n * x - s) * (n - 1) >= 9 * n * v
