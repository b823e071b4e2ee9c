-- Patients, episodes, population share, duration and linked encounter cost by condition, demographics and status.
WITH p AS (
  SELECT lower(id) AS patient_id, gender, race, state,
         year(coalesce(deathdate, DATE '2025-01-01')) - year(birthdate)
           - CASE WHEN month(coalesce(deathdate, DATE '2025-01-01')) * 100 + day(coalesce(deathdate, DATE '2025-01-01'))
                       < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age_years
  FROM patients),
b AS (
  SELECT patient_id, gender, race, state,
         CASE WHEN age_years < 18 THEN '0–17' WHEN age_years < 35 THEN '18–34' WHEN age_years < 50 THEN '35–49'
              WHEN age_years < 65 THEN '50–64' WHEN age_years < 75 THEN '65–74' ELSE '75+' END AS age_band
  FROM p),
pop AS (SELECT count(DISTINCT lower(id)) AS n FROM patients),
g AS (
  SELECT c.code AS snomed_code, c.description AS condition_name, b.age_band, b.gender, b.race, b.state,
         c.stop_time IS NULL AS is_active,
         count(DISTINCT lower(c.patient)) AS patient_count, count(*) AS episode_count,
         CAST(sum(c.stop_time - c.start_time) AS HUGEINT) AS s_days, count(c.stop_time - c.start_time) AS n_days,
         CAST(sum(e.total_claim_cost) * 100 AS HUGEINT) AS s_cost, count(e.total_claim_cost) AS n_cost
  FROM conditions c LEFT JOIN b ON lower(c.patient) = b.patient_id
       LEFT JOIN encounters e ON lower(c.encounter) = lower(e.id)
  GROUP BY ALL)
SELECT snomed_code, condition_name, age_band, gender, race, state, is_active,
       CAST(patient_count AS BIGINT) AS patient_count, CAST(episode_count AS BIGINT) AS episode_count,
       CAST(CAST(((2 * CAST(patient_count AS HUGEINT) * 10000 + pop.n) // (2 * pop.n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS prevalence_pct,
       CASE WHEN n_days > 0 THEN CAST(CAST(sign(s_days) * ((2 * abs(s_days) * 10 + n_days) // (2 * n_days)) AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,1)) END AS avg_duration_days,
       CASE WHEN n_cost > 0 THEN CAST(CAST(sign(s_cost) * ((2 * abs(s_cost) + n_cost) // (2 * n_cost)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_encounter_cost
FROM g, pop
