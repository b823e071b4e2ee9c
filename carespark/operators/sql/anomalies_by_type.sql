-- The 10 encounter types with the most flagged cost anomalies, pooled across classes.
SELECT encounter_type, CAST(count(*) AS BIGINT) AS flagged_count
FROM ({{encounter_cost_anomalies}})
WHERE is_cost_anomaly AND encounter_type IS NOT NULL
GROUP BY 1 ORDER BY flagged_count DESC, encounter_type LIMIT 10
