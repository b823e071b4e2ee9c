-- New cases per condition and year among patients alive on 1 January and without an earlier onset.
WITH o AS (
  SELECT lower(patient) AS p, code, min(start_time) AS onset FROM conditions WHERE code IS NOT NULL GROUP BY 1, 2),
k AS (SELECT DISTINCT code, year(onset) AS y FROM o),
r AS (
  SELECT k.code, k.y, count(*) FILTER (WHERE year(o.onset) = k.y) AS new_patients, count(*) AS at_risk
  FROM k JOIN patients AS q ON q.birthdate < make_date(k.y, 1, 1)
        AND (q.deathdate IS NULL OR q.deathdate >= make_date(k.y, 1, 1))
  LEFT JOIN o ON o.p = lower(q.id) AND o.code = k.code
  WHERE o.onset IS NULL OR o.onset >= make_date(k.y, 1, 1) GROUP BY 1, 2)
SELECT code AS snomed_code, y AS onset_year, new_patients, at_risk AS at_risk_patients,
       1000.0::DOUBLE * new_patients / at_risk AS incidence_per_1000
FROM r WHERE new_patients > 0
