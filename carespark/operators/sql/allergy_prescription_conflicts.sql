-- Prescriptions of a drug to which the patient had a recorded allergy on the day they start.
WITH m AS (
  SELECT row_number() OVER () AS n, *, CAST(timezone('UTC', start_time) AS DATE) AS day FROM medications),
p AS (
  SELECT m.n, min(a.start_time) AS since,
         max(greatest(list_position(['MILD', 'MODERATE', 'SEVERE'], upper(a.severity1)),
                      list_position(['MILD', 'MODERATE', 'SEVERE'], upper(a.severity2)))) AS worst
  FROM m JOIN allergies AS a ON lower(a.patient) = lower(m.patient) AND a.code = m.code AND a.system = 'RxNorm'
   AND a.start_time <= m.day AND (a.stop_time IS NULL OR a.stop_time >= m.day)
  GROUP BY m.n)
SELECT lower(patient) AS patient_id, lower(encounter) AS encounter_id, code AS rxnorm_code, description, start_time,
       since AS allergy_since, CASE worst WHEN 1 THEN 'MILD' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'SEVERE' END AS worst_severity
FROM m JOIN p USING (n)
