-- Lifetime encounter volume and cost per age band, gender and state, from the patient mart.
WITH g AS (
  SELECT age_band, gender, state, count(*) AS patients, count(*) FILTER (WHERE is_deceased) AS deceased,
         sum(total_encounters) AS total_encounters, sum(lifetime_claim_cost) AS lifetime_claim_cost,
         sum(lifetime_oop) AS lifetime_oop, CAST(sum(lifetime_claim_cost) * 100 AS HUGEINT) AS s, count(*) AS n
  FROM ({{patient_demographics}}) GROUP BY 1, 2, 3)
SELECT age_band, gender, state, CAST(patients AS BIGINT) AS patients, CAST(deceased AS BIGINT) AS deceased,
       CAST(total_encounters AS BIGINT) AS total_encounters, CAST(lifetime_claim_cost AS DECIMAL(38,2)) AS lifetime_claim_cost,
       CAST(lifetime_oop AS DECIMAL(38,2)) AS lifetime_oop,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS avg_lifetime_claim_cost
FROM g
