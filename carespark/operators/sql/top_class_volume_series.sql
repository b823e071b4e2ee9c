-- Monthly counts and flags of the 5 busiest classes, by class rank then month.
WITH m AS ({{monthly_volume_anomalies}}),
t AS (
  SELECT encounter_class, row_number() OVER (ORDER BY encounter_count DESC, encounter_class) AS rk
  FROM (SELECT encounter_class, sum(encounter_count) AS encounter_count FROM m
        WHERE encounter_class IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5))
SELECT m.encounter_class, m.encounter_month, m.encounter_count, m.is_volume_anomaly
FROM m JOIN t USING (encounter_class)
ORDER BY t.rk, m.encounter_month
