-- Each patient's latest observation per code: greatest time, then greatest value, then greatest units (NULL lowest).
SELECT patient_id, loinc_code, observed_at, value, units FROM (
  SELECT lower(patient) AS patient_id, code AS loinc_code, date_time AS observed_at, value, units,
         row_number() OVER (PARTITION BY lower(patient), code
                            ORDER BY date_time DESC NULLS LAST, value COLLATE "C" DESC NULLS LAST, units COLLATE "C" DESC NULLS LAST) AS rn
  FROM observations)
WHERE rn = 1
