-- Staging view of patients with age (completed years, frozen at death), deceased and minor flags; as_of 2025-01-01.
SELECT lower(id) AS patient_id, birthdate, deathdate, gender, race, ethnicity, marital, city, state, zip,
       lat, lon, income, healthcare_expenses, healthcare_coverage,
       CAST(year(coalesce(deathdate, DATE '2025-01-01')) - year(birthdate)
            - CASE WHEN month(coalesce(deathdate, DATE '2025-01-01')) * 100 + day(coalesce(deathdate, DATE '2025-01-01'))
                        < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS INTEGER) AS age_years,
       deathdate IS NOT NULL AS is_deceased,
       (2025 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END) < 18 AS is_minor
FROM patients
