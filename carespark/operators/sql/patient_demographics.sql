-- One row per patient: demographics, age band (en dash), lifetime encounter totals and condition counts.
WITH p AS (
  SELECT lower(id) AS patient_id, gender, race, ethnicity, marital, state, city, zip, lat, lon, birthdate, deathdate,
         CAST(year(coalesce(deathdate, DATE '2025-01-01')) - year(birthdate)
              - CASE WHEN month(coalesce(deathdate, DATE '2025-01-01')) * 100 + day(coalesce(deathdate, DATE '2025-01-01'))
                          < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS INTEGER) AS age_years,
         deathdate IS NOT NULL AS is_deceased, income, healthcare_expenses, healthcare_coverage
  FROM patients),
e AS (
  SELECT lower(patient) AS patient_id, count(*) AS total_encounters, sum(total_claim_cost) AS lifetime_claim_cost,
         sum(total_claim_cost - payer_coverage) AS lifetime_oop, min(start_time) AS first_start, max(start_time) AS last_start
  FROM encounters GROUP BY 1),
c AS (
  SELECT lower(patient) AS patient_id, count(DISTINCT code) AS unique_conditions,
         count(*) FILTER (WHERE stop_time IS NULL) AS active_conditions
  FROM conditions GROUP BY 1)
SELECT p.*,
       CASE WHEN age_years < 18 THEN '0–17' WHEN age_years < 35 THEN '18–34' WHEN age_years < 50 THEN '35–49'
            WHEN age_years < 65 THEN '50–64' WHEN age_years < 75 THEN '65–74' ELSE '75+' END AS age_band,
       CAST(coalesce(e.total_encounters, 0) AS BIGINT) AS total_encounters,
       CAST(coalesce(e.lifetime_claim_cost, 0) AS DECIMAL(38,2)) AS lifetime_claim_cost,
       CAST(coalesce(e.lifetime_oop, 0) AS DECIMAL(38,2)) AS lifetime_oop,
       CAST(timezone('UTC', e.first_start) AS DATE) AS first_encounter_date,
       CAST(timezone('UTC', e.last_start) AS DATE) AS last_encounter_date,
       CAST(coalesce(c.unique_conditions, 0) AS BIGINT) AS unique_conditions,
       CAST(coalesce(c.active_conditions, 0) AS BIGINT) AS active_conditions
FROM p LEFT JOIN e USING (patient_id) LEFT JOIN c USING (patient_id)
