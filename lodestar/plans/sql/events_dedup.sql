SELECT event_id, user_id, event_type, "timestamp", session_id, timezone('UTC', received_at) AS received_at
FROM raw_events
QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at,
    user_id NULLS FIRST, event_type NULLS FIRST, "timestamp" NULLS FIRST, session_id NULLS FIRST) = 1
