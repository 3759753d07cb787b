WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)')
            THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')
                - to_seconds(CASE WHEN substr("timestamp", 20, 1) = 'Z' THEN 0
                    ELSE (CASE WHEN substr("timestamp", 20, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr("timestamp", 21, 2) AS INTEGER) * 3600
                           + COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0) * 60)
                    END)
        END AS event_ts
    FROM raw_events
),
ev AS (
    SELECT *, CAST(event_ts AS DATE) AS event_date FROM parsed
),
e AS (SELECT user_id, event_ts FROM ev WHERE event_ts IS NOT NULL AND user_id IS NOT NULL),
g AS (
    SELECT user_id, event_ts,
        CASE WHEN LAG(event_ts) OVER w IS NULL
            OR epoch(event_ts) - epoch(LAG(event_ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_session
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
),
s AS (
    SELECT user_id, event_ts,
        SUM(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, new_session DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
)
SELECT user_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end, COUNT(*) AS event_count
FROM s GROUP BY user_id, session_no
