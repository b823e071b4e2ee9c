-- Cost, score and flag of every encounter.
SELECT encounter_id, total_claim_cost, cost_z_score, is_cost_anomaly FROM ({{encounter_cost_anomalies}})
