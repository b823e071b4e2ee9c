-- Rows, distinct patients and base cost totals per procedure code and description.
WITH g AS (
  SELECT code AS snomed_code, description, count(*) AS procedure_count, count(DISTINCT lower(patient)) AS unique_patients,
         sum(base_cost) AS total_base_cost, CAST(sum(base_cost) * 100 AS HUGEINT) AS s, count(base_cost) AS n
  FROM procedures GROUP BY 1, 2)
SELECT snomed_code, description, CAST(procedure_count AS BIGINT) AS procedure_count, CAST(unique_patients AS BIGINT) AS unique_patients,
       CAST(total_base_cost AS DECIMAL(38,2)) AS total_base_cost,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_base_cost
FROM g
