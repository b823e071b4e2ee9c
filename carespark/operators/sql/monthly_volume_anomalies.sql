-- Each class-month count scored against up to six earlier observed months of its class (rows, not calendar
-- months); flag when sd > 0 and |z| >= 2, tested exactly.
WITH e AS (
  SELECT encounterclass AS encounter_class, CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS encounter_month,
         lower(patient) AS patient_id, total_claim_cost
  FROM encounters),
m AS (
  SELECT encounter_class, encounter_month, CAST(count(*) AS HUGEINT) AS c, count(DISTINCT patient_id) AS unique_patients,
         sum(total_claim_cost) AS total_claim_cost, CAST(sum(total_claim_cost) * 100 AS HUGEINT) AS s_cost,
         count(total_claim_cost) AS n_cost
  FROM e GROUP BY 1, 2),
w AS (
  SELECT *, count(c) OVER win AS n, CAST(sum(c) OVER win AS HUGEINT) AS s, CAST(sum(c * c) OVER win AS HUGEINT) AS q
  FROM m WINDOW win AS (PARTITION BY encounter_class ORDER BY encounter_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
v AS (SELECT *, n * q - s * s AS v FROM w)
SELECT encounter_class, CAST(year(encounter_month) AS INTEGER) AS encounter_year, encounter_month,
       CAST(c AS BIGINT) AS encounter_count, CAST(unique_patients AS BIGINT) AS unique_patients,
       CAST(total_claim_cost AS DECIMAL(38,2)) AS total_claim_cost,
       CASE WHEN n_cost > 0 THEN CAST(CAST(sign(s_cost) * ((2 * abs(s_cost) + n_cost) // (2 * n_cost)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_claim_cost,
       CASE WHEN n > 0 THEN CAST(CAST((2 * s * 100 + n) // (2 * n) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS rolling_avg_count,
       CASE WHEN n >= 2 THEN CAST(round(CAST(CAST(sqrt(v::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) END AS rolling_stddev_count,
       CASE WHEN n >= 2 AND v > 0 THEN CAST(round(CAST(CAST((c::DOUBLE - s::DOUBLE / n::DOUBLE) / sqrt(v::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) END AS volume_z_score,
       coalesce(n >= 2 AND v > 0 AND (n * c - s) * (n * c - s) * (n - 1) >= 4 * n * v, false) AS is_volume_anomaly
FROM v
