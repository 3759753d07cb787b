SELECT COALESCE(NULLIF(event_type, ''), 'unknown') AS event_type, COUNT(*) AS event_count
FROM raw_events GROUP BY 1
