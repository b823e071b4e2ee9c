-- Rows of each review table and of each exported mart.
SELECT 'cost_anomaly_rate' AS artifact, CAST(count(*) AS BIGINT) AS rows FROM ({{cost_anomaly_rate}})
UNION ALL SELECT 'top_cost_anomalies', count(*) FROM ({{top_cost_anomalies}})
UNION ALL SELECT 'cost_score_points', count(*) FROM ({{cost_score_points}})
UNION ALL SELECT 'anomalies_by_type', count(*) FROM ({{anomalies_by_type}})
UNION ALL SELECT 'top_encounter_classes', count(*) FROM ({{top_encounter_classes}})
UNION ALL SELECT 'top_class_volume_series', count(*) FROM ({{top_class_volume_series}})
UNION ALL SELECT mart_name, rows FROM ({{mart_row_counts}})
