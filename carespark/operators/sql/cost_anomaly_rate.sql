-- Flagged encounters, all encounters and their share over the cost anomaly mart.
SELECT CAST(count(*) FILTER (WHERE is_cost_anomaly) AS BIGINT) AS flagged_count, CAST(count(*) AS BIGINT) AS encounter_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_cost_anomaly))::DOUBLE / count(*) END AS flagged_share
FROM ({{encounter_cost_anomalies}})
