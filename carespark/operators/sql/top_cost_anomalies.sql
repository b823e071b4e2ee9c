-- The 20 flagged encounters with the highest signed, rounded cost score.
SELECT encounter_id, encounter_type, state, total_claim_cost, peer_avg_cost, cost_z_score
FROM ({{encounter_cost_anomalies}})
WHERE is_cost_anomaly
ORDER BY cost_z_score DESC NULLS LAST, encounter_id
LIMIT 20
