-- Encounters, flagged cost anomalies and their share per provider, with the provider's name and speciality.
WITH a AS (
  SELECT provider_id, count(*) AS encounter_count, count(*) FILTER (WHERE is_cost_anomaly) AS flagged_count
  FROM ({{encounter_cost_anomalies}}) GROUP BY 1)
SELECT a.provider_id, p.name AS provider_name, p.speciality, CAST(encounter_count AS BIGINT) AS encounter_count,
       CAST(flagged_count AS BIGINT) AS flagged_count, flagged_count::DOUBLE / encounter_count AS flagged_share
FROM a LEFT JOIN providers p ON a.provider_id = lower(p.id)
