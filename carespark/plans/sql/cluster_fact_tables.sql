-- Rows per table and UTC event year of the clustered layout (NULL year for a NULL event time).
SELECT 'encounters' AS table_name, CAST(year(timezone('UTC', start_time)) AS INTEGER) AS event_year, CAST(count(*) AS BIGINT) AS rows FROM encounters GROUP BY 2
UNION ALL SELECT 'conditions', CAST(year(start_time) AS INTEGER), count(*) FROM conditions GROUP BY 2
UNION ALL SELECT 'medications', CAST(year(timezone('UTC', start_time)) AS INTEGER), count(*) FROM medications GROUP BY 2
UNION ALL SELECT 'procedures', CAST(year(timezone('UTC', start_time)) AS INTEGER), count(*) FROM procedures GROUP BY 2
UNION ALL SELECT 'observations', CAST(year(timezone('UTC', date_time)) AS INTEGER), count(*) FROM observations GROUP BY 2
UNION ALL SELECT 'immunizations', CAST(year(timezone('UTC', date_time)) AS INTEGER), count(*) FROM immunizations GROUP BY 2
