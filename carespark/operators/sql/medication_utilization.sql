-- Prescriptions, patients, cost and coverage by drug, reason, payer name, demographics and active status.
WITH p AS (
  SELECT lower(id) AS patient_id, gender, state,
         year(coalesce(deathdate, DATE '2025-01-01')) - year(birthdate)
           - CASE WHEN month(coalesce(deathdate, DATE '2025-01-01')) * 100 + day(coalesce(deathdate, DATE '2025-01-01'))
                       < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age_years
  FROM patients),
b AS (
  SELECT patient_id, gender, state,
         CASE WHEN age_years < 18 THEN '0–17' WHEN age_years < 35 THEN '18–34' WHEN age_years < 50 THEN '35–49'
              WHEN age_years < 65 THEN '50–64' WHEN age_years < 75 THEN '65–74' ELSE '75+' END AS age_band
  FROM p),
m AS (
  SELECT *, CAST(payer_coverage * 100 AS HUGEINT) * 1000 AS num, CAST(totalcost * 100 AS HUGEINT) AS den
  FROM medications),
r AS (
  SELECT m.*, CASE WHEN den = 0 OR num IS NULL OR den IS NULL THEN NULL
                   ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS pct10
  FROM m),
g AS (
  SELECT r.code AS rxnorm_code, r.description AS medication_name, r.reasondescription AS reason_description,
         y.name AS payer_name, b.age_band, b.gender, b.state, r.stop_time IS NULL AS is_active,
         count(DISTINCT lower(r.patient)) AS unique_patients, count(*) AS prescription_count,
         CAST(sum(r.totalcost) * 100 AS HUGEINT) AS s_cost, count(r.totalcost) AS n_cost,
         sum(r.totalcost) AS total_cost, sum(r.payer_coverage) AS total_payer_coverage,
         sum(r.totalcost - r.payer_coverage) AS total_patient_cost,
         CAST(sum(r.pct10) AS HUGEINT) AS s_pct, count(r.pct10) AS n_pct
  FROM r LEFT JOIN b ON lower(r.patient) = b.patient_id LEFT JOIN payers y ON lower(r.payer) = lower(y.id)
  GROUP BY ALL)
SELECT rxnorm_code, medication_name, reason_description, payer_name, age_band, gender, state, is_active,
       CAST(unique_patients AS BIGINT) AS unique_patients, CAST(prescription_count AS BIGINT) AS prescription_count,
       CASE WHEN n_cost > 0 THEN CAST(CAST(sign(s_cost) * ((2 * abs(s_cost) + n_cost) // (2 * n_cost)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_total_cost,
       CAST(total_cost AS DECIMAL(38,2)) AS total_cost, CAST(total_payer_coverage AS DECIMAL(38,2)) AS total_payer_coverage,
       CAST(total_patient_cost AS DECIMAL(38,2)) AS total_patient_cost,
       CASE WHEN n_pct > 0 THEN CAST(CAST(sign(s_pct) * ((2 * abs(s_pct) + n_pct) // (2 * n_pct)) AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,1)) END AS avg_payer_coverage_pct
FROM g
