-- Class-months whose encounter count changes when rows arriving more than 30 days late are merged in.
WITH o AS (SELECT *, row_number() OVER () AS pos FROM encounters),
r AS (SELECT *, max(start_time) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM o),
g AS (
  SELECT encounterclass AS encounter_class, CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS encounter_month,
         count(*) FILTER (WHERE NOT coalesce(epoch_us(prev) - epoch_us(start_time) > 30 * 86400000000, false)) AS on_time_count,
         count(*) AS final_count
  FROM r GROUP BY 1, 2)
SELECT encounter_class, encounter_month, CAST(on_time_count AS BIGINT) AS on_time_count, CAST(final_count AS BIGINT) AS final_count,
       CAST(final_count - on_time_count AS BIGINT) AS late_rows
FROM g WHERE final_count <> on_time_count
