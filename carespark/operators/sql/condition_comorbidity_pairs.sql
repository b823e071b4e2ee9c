-- Pairs of condition codes held by one patient, with patient counts and lift.
WITH h AS (SELECT DISTINCT lower(patient) AS p, code FROM conditions WHERE code IS NOT NULL),
n AS (SELECT code, count(*) AS n FROM h GROUP BY code),
b AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS patients_both
      FROM h AS x JOIN h AS y ON x.p = y.p AND x.code < y.code GROUP BY 1, 2)
SELECT code_a, code_b, patients_both, na.n AS patients_a, nb.n AS patients_b,
       patients_both::DOUBLE * (SELECT count(*) FROM patients) / (na.n::DOUBLE * nb.n) AS lift
FROM b JOIN n AS na ON na.code = code_a JOIN n AS nb ON nb.code = code_b
