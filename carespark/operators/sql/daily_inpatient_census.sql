-- Distinct patients in hospital at 00:00 UTC, per organization and day.
WITH s AS (
  SELECT lower(organization) AS organization_id, lower(patient) AS patient_id,
         timezone('UTC', start_time) AS a, timezone('UTC', stop_time) AS b
  FROM encounters WHERE encounterclass = 'inpatient' AND stop_time > start_time),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b, INTERVAL 1 DAY)) AS midnight FROM s),
o AS (SELECT lower(id) AS id, min(name) AS name FROM organizations GROUP BY 1)
SELECT organization_id, CAST(midnight AS DATE) AS census_date, any_value(o.name) AS organization_name,
       count(DISTINCT patient_id) AS patients_present
FROM d LEFT JOIN o ON o.id = organization_id WHERE a <= midnight AND midnight < b GROUP BY 1, 2
