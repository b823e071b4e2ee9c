-- Row count of each of the six marts.
SELECT 'patient_demographics' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM ({{patient_demographics}})
UNION ALL SELECT 'encounter_trends', count(*) FROM ({{encounter_trends}})
UNION ALL SELECT 'condition_prevalence', count(*) FROM ({{condition_prevalence}})
UNION ALL SELECT 'medication_utilization', count(*) FROM ({{medication_utilization}})
UNION ALL SELECT 'encounter_cost_anomalies', count(*) FROM ({{encounter_cost_anomalies}})
UNION ALL SELECT 'monthly_volume_anomalies', count(*) FROM ({{monthly_volume_anomalies}})
