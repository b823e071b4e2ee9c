-- Inpatient stays, stays followed by another inpatient admission of the same patient after their stop and
-- within 30 days, and the rate, per UTC year of the stay and band of the patient's age on the day of admission.
WITH s AS (
  SELECT lower(patient) AS patient_id, start_time, stop_time, CAST(timezone('UTC', start_time) AS DATE) AS admitted
  FROM encounters WHERE encounterclass = 'inpatient'),
f AS (
  SELECT s.*, EXISTS (
           SELECT 1 FROM s AS n WHERE n.patient_id = s.patient_id AND n.start_time > s.stop_time
             AND epoch_us(n.start_time) - epoch_us(s.stop_time) <= 30 * 86400000000) AS readmitted
  FROM s),
a AS (
  SELECT f.*, p.id, year(admitted) - year(birthdate)
           - CASE WHEN month(admitted) * 100 + day(admitted) < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age
  FROM f LEFT JOIN patients AS p ON lower(p.id) = f.patient_id)
SELECT CAST(year(admitted) AS INTEGER) AS encounter_year,
       CASE WHEN id IS NULL THEN NULL WHEN age < 18 THEN '0–17' WHEN age < 35 THEN '18–34' WHEN age < 50 THEN '35–49'
            WHEN age < 65 THEN '50–64' WHEN age < 75 THEN '65–74' ELSE '75+' END AS age_band,
       CAST(count(*) AS BIGINT) AS index_stays,
       CAST(count(*) FILTER (WHERE readmitted) AS BIGINT) AS readmitted_stays,
       (count(*) FILTER (WHERE readmitted))::DOUBLE / count(*) AS readmission_rate
FROM a GROUP BY 1, 2
