-- Doses, vaccinated patients and cost per vaccine code, description and UTC year.
SELECT code, description, CAST(year(timezone('UTC', date_time)) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS doses,
       CAST(count(DISTINCT lower(patient)) AS BIGINT) AS unique_patients, CAST(sum(base_cost) AS DECIMAL(38,2)) AS total_base_cost
FROM immunizations GROUP BY 1, 2, 3
