-- The 5 classes with the largest total monthly encounter count.
SELECT encounter_class, CAST(sum(encounter_count) AS BIGINT) AS encounter_count
FROM ({{monthly_volume_anomalies}})
WHERE encounter_class IS NOT NULL
GROUP BY 1 ORDER BY encounter_count DESC, encounter_class LIMIT 5
