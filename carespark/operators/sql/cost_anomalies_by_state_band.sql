-- Encounters, flags, unscored rows and flagged cost per patient state and age band.
SELECT state, age_band, CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(count(*) FILTER (WHERE is_cost_anomaly) AS BIGINT) AS flagged_count,
       CAST(count(*) FILTER (WHERE is_cost_anomaly IS NULL) AS BIGINT) AS unscored_count,
       CAST(sum(total_claim_cost) FILTER (WHERE is_cost_anomaly) AS DECIMAL(38,2)) AS flagged_claim_cost
FROM ({{encounter_cost_anomalies}}) GROUP BY 1, 2
