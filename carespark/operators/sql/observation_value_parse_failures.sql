-- Observations typed exactly 'numeric' whose non-NULL value text is not a number.
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, date_time AS observed_at,
       code AS loinc_code, value
FROM observations
WHERE type = 'numeric' AND value IS NOT NULL
  AND NOT regexp_full_match(value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
