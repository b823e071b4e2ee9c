-- Staging view of observations (lenient): decimal value for rows typed exactly 'numeric' whose text is a number.
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, date_time AS observed_at, category,
       code AS loinc_code, description, value, units, type,
       CASE WHEN type = 'numeric' AND regexp_full_match(value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(value) AS DECIMAL(38,10)) END AS value_numeric
FROM observations
