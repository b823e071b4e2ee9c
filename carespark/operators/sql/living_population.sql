-- Living patients by age band (ASCII hyphen labels), gender, race and ethnicity; as_of 2025-01-01.
WITH p AS (
  SELECT gender, race, ethnicity,
         2025 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age
  FROM patients WHERE deathdate IS NULL)
SELECT CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' WHEN age < 75 THEN '65-74' ELSE '75+' END AS age_band,
       gender, race, ethnicity, CAST(count(*) AS BIGINT) AS patient_count
FROM p GROUP BY ALL ORDER BY age_band NULLS LAST, gender NULLS LAST, race NULLS LAST, ethnicity NULLS LAST
