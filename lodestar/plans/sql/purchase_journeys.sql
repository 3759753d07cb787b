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
own AS (SELECT * FROM ev WHERE event_ts IS NOT NULL AND user_id IS NOT NULL),
bought AS (SELECT DISTINCT user_id, event_ts AS purchased_at FROM own WHERE event_type = 'purchase'),
led AS (SELECT own.*, b.purchased_at FROM own ASOF JOIN bought b ON own.user_id = b.user_id AND own.event_ts <= b.purchased_at)
SELECT user_id, purchased_at, MIN(event_ts) AS started_at,
    COUNT(DISTINCT event_id) FILTER (event_type = 'page_view') AS views,
    COUNT(DISTINCT event_id) FILTER (event_type = 'search') AS searches,
    COUNT(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS carts,
    COUNT(DISTINCT session_id) AS sessions
FROM led GROUP BY user_id, purchased_at
