-- Released patients (k = 11): small combinations lose race and state, then are withheld; figures are top-coded.
WITH people AS (
  SELECT b.age_band, b.gender, lower(trim(b.race)) AS race, b.state, coalesce(e.n, 0) AS n,
         round(coalesce(e.cost, 0) / 1000) * 1000 AS cost
  FROM ({{patient_bands}}) b
  LEFT JOIN (SELECT lower(patient) AS patient_id, count(*) AS n, sum(total_claim_cost) AS cost FROM encounters GROUP BY 1) e USING (patient_id)),
capped AS (
  SELECT age_band, gender, race, state,
         least(n, (SELECT min(n) FROM (SELECT n FROM people ORDER BY n DESC LIMIT 11))) AS total_encounters,
         least(cost, (SELECT min(cost) FROM (SELECT cost FROM people ORDER BY cost DESC LIMIT 11))) AS lifetime_claim_cost
  FROM people),
coarse AS (
  SELECT age_band, gender, CASE WHEN c >= 11 THEN race END AS race, CASE WHEN c >= 11 THEN state END AS state,
         total_encounters, lifetime_claim_cost
  FROM (SELECT *, count(*) OVER (PARTITION BY age_band, gender, race, state) AS c FROM capped))
SELECT age_band, gender, race, state, total_encounters, lifetime_claim_cost
FROM (SELECT *, count(*) OVER (PARTITION BY age_band, gender, race, state) AS c FROM coarse) WHERE c >= 11
