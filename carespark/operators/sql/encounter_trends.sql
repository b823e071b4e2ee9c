-- Encounter volume, cost and duration by month, class, type, payer name and patient demographics.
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
g AS (
  SELECT CAST(year(timezone('UTC', e.start_time)) AS INTEGER) AS encounter_year,
         CAST(date_trunc('month', timezone('UTC', e.start_time)) AS DATE) AS encounter_month,
         e.encounterclass AS encounter_class, e.description AS encounter_type, y.name AS payer_name,
         b.age_band, b.gender, b.race, b.state,
         count(*) AS encounter_count, count(DISTINCT lower(e.patient)) AS unique_patients,
         CAST(sum(e.total_claim_cost) * 100 AS HUGEINT) AS s_cost, count(e.total_claim_cost) AS n_cost,
         sum(e.total_claim_cost) AS total_claim_cost, sum(e.payer_coverage) AS total_payer_coverage,
         sum(e.total_claim_cost - e.payer_coverage) AS total_patient_oop,
         CAST(sum(epoch_us(e.stop_time) - epoch_us(e.start_time)) AS HUGEINT) AS s_us,
         count(epoch_us(e.stop_time) - epoch_us(e.start_time)) AS n_us
  FROM encounters e LEFT JOIN b ON lower(e.patient) = b.patient_id
       LEFT JOIN payers y ON lower(e.payer) = lower(y.id)
  GROUP BY ALL)
SELECT encounter_year, encounter_month, encounter_class, encounter_type, payer_name, age_band, gender, race, state,
       CAST(encounter_count AS BIGINT) AS encounter_count, CAST(unique_patients AS BIGINT) AS unique_patients,
       CASE WHEN n_cost > 0 THEN CAST(CAST(sign(s_cost) * ((2 * abs(s_cost) + n_cost) // (2 * n_cost)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_claim_cost,
       CAST(total_claim_cost AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(total_payer_coverage AS DECIMAL(38,2)) AS total_payer_coverage,
       CAST(total_patient_oop AS DECIMAL(38,2)) AS total_patient_oop,
       CASE WHEN n_us > 0 THEN CAST(CAST(sign(s_us) * ((2 * abs(s_us) * 100 + n_us * 3600000000) // (2 * n_us * 3600000000)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_duration_hours
FROM g
