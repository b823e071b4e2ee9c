-- Every encounter scored against its peer group (same non-NULL class and type); flag needs sd > 0,
-- at least 10 peer rows and |z| >= 3, tested exactly on integer cent moments.
WITH b AS ({{patient_bands}}),
e AS (
  SELECT lower(id) AS encounter_id, lower(patient) AS patient_id, lower(provider) AS provider_id,
         encounterclass AS encounter_class, description AS encounter_type, start_time,
         CAST(year(timezone('UTC', start_time)) AS INTEGER) AS encounter_year,
         CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS encounter_month,
         total_claim_cost, payer_coverage, CAST(total_claim_cost - payer_coverage AS DECIMAL(11,2)) AS patient_oop,
         (epoch_us(stop_time) - epoch_us(start_time)) / 3600000000.0 AS duration_hours,
         CAST(total_claim_cost * 100 AS HUGEINT) AS x
  FROM encounters),
s AS (
  SELECT encounter_class, encounter_type, count(*) AS peer_encounter_count, count(x) AS n,
         CAST(sum(x) AS HUGEINT) AS s, CAST(sum(x * x) AS HUGEINT) AS q
  FROM e WHERE encounter_class IS NOT NULL AND encounter_type IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT e.*, b.age_band, b.gender, b.state, s.peer_encounter_count, s.n, s.s, s.q, s.n * s.q - s.s * s.s AS v
  FROM e LEFT JOIN b USING (patient_id)
       LEFT JOIN s ON e.encounter_class = s.encounter_class AND e.encounter_type = s.encounter_type)
SELECT encounter_id, patient_id, age_band, gender, state, provider_id, encounter_class, encounter_type, start_time,
       encounter_year, encounter_month, total_claim_cost, payer_coverage, patient_oop, duration_hours,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS peer_avg_cost,
       CASE WHEN n >= 2 THEN CAST(round(CAST(CAST(sqrt(v::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) / 100.0 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) END AS peer_stddev_cost,
       CAST(peer_encounter_count AS BIGINT) AS peer_encounter_count,
       CASE WHEN NOT coalesce(n >= 2 AND v > 0, false) THEN CAST(0 AS DECIMAL(38,2))
            WHEN x IS NULL THEN NULL
            ELSE CAST(round(CAST(CAST((x::DOUBLE - s::DOUBLE / n::DOUBLE) / sqrt(v::DOUBLE / (n::DOUBLE * (n::DOUBLE - 1))) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) END AS cost_z_score,
       CASE WHEN coalesce(n >= 2 AND v > 0 AND peer_encounter_count >= 10, false)
            THEN CASE WHEN x IS NOT NULL THEN (n * x - s) * (n * x - s) * (n - 1) >= 9 * n * v END
            ELSE false END AS is_cost_anomaly
FROM j
