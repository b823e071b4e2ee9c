-- Months, scored months and flagged months per class, plus an overall row.
WITH m AS ({{monthly_volume_anomalies}})
SELECT 'class' AS scope, encounter_class, CAST(count(*) AS BIGINT) AS months,
       CAST(count(volume_z_score) AS BIGINT) AS scored_months,
       CAST(count(*) FILTER (WHERE is_volume_anomaly) AS BIGINT) AS flagged_months
FROM m GROUP BY encounter_class
UNION ALL
SELECT 'all', NULL, CAST(count(*) AS BIGINT), CAST(count(volume_z_score) AS BIGINT),
       CAST(count(*) FILTER (WHERE is_volume_anomaly) AS BIGINT)
FROM m
