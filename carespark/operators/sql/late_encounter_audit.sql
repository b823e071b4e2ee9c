-- Encounters arriving more than 30 days behind the newest start time of the rows before them in file order.
WITH o AS (SELECT *, row_number() OVER () AS pos FROM encounters),
r AS (SELECT *, max(start_time) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM o)
SELECT lower(id) AS encounter_id, encounterclass AS encounter_class, start_time, CAST(pos AS BIGINT) AS position,
       (epoch_us(prev) - epoch_us(start_time)) / 3600000000.0 AS lateness_hours
FROM r WHERE epoch_us(prev) - epoch_us(start_time) > 30 * 86400000000
