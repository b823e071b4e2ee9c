-- The 50 conditions with the most distinct patients, with episodes, linked encounter cost and prevalence.
WITH pop AS (SELECT count(*) AS n FROM patients),
g AS (
  SELECT c.description, c.code, count(DISTINCT lower(c.patient)) AS patient_count, count(*) AS condition_episodes,
         CAST(sum(e.total_claim_cost) * 100 AS HUGEINT) AS s, count(e.total_claim_cost) AS n
  FROM conditions c LEFT JOIN encounters e ON lower(c.encounter) = lower(e.id) GROUP BY 1, 2)
SELECT description, code, CAST(patient_count AS BIGINT) AS patient_count, CAST(condition_episodes AS BIGINT) AS condition_episodes,
       CASE WHEN g.n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + g.n) // (2 * g.n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_encounter_cost,
       CAST(CAST((2 * CAST(patient_count AS HUGEINT) * 10000 + pop.n) // (2 * pop.n) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS prevalence_pct
FROM g, pop
ORDER BY patient_count DESC, description NULLS LAST, code NULLS LAST LIMIT 50
