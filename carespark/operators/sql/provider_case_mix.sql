-- Encounters, patients, cost and anomalies per organization and speciality, with the organization's total.
WITH rows AS (
  SELECT lower(e.organization) AS organization_id, p.speciality, lower(e.patient) AS patient_id, e.total_claim_cost,
         coalesce(a.is_cost_anomaly, false) AS flagged
  FROM encounters e
  LEFT JOIN (SELECT DISTINCT encounter_id, is_cost_anomaly FROM ({{encounter_cost_anomalies}})) a ON a.encounter_id = lower(e.id)
  LEFT JOIN providers p ON lower(p.id) = lower(e.provider)),
mix AS (
  SELECT organization_id, speciality, count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count,
         CAST(sum(total_claim_cost) * 100 AS HUGEINT) AS s, count(total_claim_cost) AS n,
         count(*) FILTER (WHERE flagged) / count(*) AS flagged_share
  FROM rows GROUP BY 1, 2),
total AS (SELECT organization_id, count(*) AS organization_encounters FROM rows GROUP BY 1)
SELECT m.organization_id, m.speciality, o.name AS organization_name, m.encounter_count, m.patient_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_claim_cost,
       m.flagged_share, t.organization_encounters, o.utilization AS stated_utilization,
       t.organization_encounters / nullif(o.utilization, 0)::DOUBLE AS utilization_ratio
FROM mix m JOIN total t ON t.organization_id IS NOT DISTINCT FROM m.organization_id
LEFT JOIN organizations o ON lower(o.id) = m.organization_id
