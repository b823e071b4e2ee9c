-- Per drug: periods covered by overlapping or touching prescriptions of a patient (any case; no stop: ongoing),
-- gaps between a patient's periods, their mean in days (1 place, halves away from zero) and gaps over 30 days.
WITH m AS (
  SELECT lower(patient) AS patient_id, code, start_time, min(description) AS description,
         max(greatest(start_time, coalesce(stop_time, TIMESTAMPTZ '9999-12-31 00:00:00+00'))) AS until
  FROM medications WHERE code IS NOT NULL AND patient IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3),
c AS (
  SELECT m.*, (SELECT max(b.until) FROM m AS b
               WHERE b.patient_id = m.patient_id AND b.code = m.code AND b.start_time < m.start_time) AS covered
  FROM m),
g AS (SELECT *, CASE WHEN start_time > covered THEN epoch_us(start_time) - epoch_us(covered) END AS gap FROM c),
r AS (
  SELECT code, min(description) AS description, count(*) FILTER (WHERE covered IS NULL OR gap IS NOT NULL) AS n,
         count(gap) AS k, CAST(sum(gap) AS HUGEINT) AS s, count(*) FILTER (WHERE gap > 30 * 86400000000) AS interrupted
  FROM g GROUP BY 1)
SELECT code AS rxnorm_code, description, CAST(n AS BIGINT) AS covered_periods, CAST(k AS BIGINT) AS gaps,
       CASE WHEN k > 0 THEN CAST(CAST((2 * s * 10 + k * 86400000000) // (2 * k * 86400000000) AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,1)) END AS avg_gap_days,
       CAST(interrupted AS BIGINT) AS interrupted
FROM r
