-- Patient id (lower-cased) with age band (en dash), gender, race and state; as_of 2025-01-01.
SELECT patient_id, gender, race, state,
       CASE WHEN age_years < 18 THEN '0–17' WHEN age_years < 35 THEN '18–34' WHEN age_years < 50 THEN '35–49'
            WHEN age_years < 65 THEN '50–64' WHEN age_years < 75 THEN '65–74' ELSE '75+' END AS age_band
FROM (
  SELECT lower(id) AS patient_id, gender, race, state,
         year(coalesce(deathdate, DATE '2025-01-01')) - year(birthdate)
           - CASE WHEN month(coalesce(deathdate, DATE '2025-01-01')) * 100 + day(coalesce(deathdate, DATE '2025-01-01'))
                       < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age_years
  FROM patients)
