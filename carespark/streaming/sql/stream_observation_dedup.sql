-- Distinct observation rows (all nine columns equal, NULL equal to NULL).
SELECT DISTINCT date_time, patient, encounter, category, code, description, value, units, type FROM observations
