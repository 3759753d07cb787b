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
active AS (SELECT DISTINCT user_id, event_date FROM ev WHERE event_ts IS NOT NULL AND user_id IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS event_date
    FROM (SELECT MIN(event_date) AS lo, MAX(event_date) AS hi FROM active) b,
        generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT days.event_date,
    (SELECT COUNT(*) FROM active a WHERE a.event_date = days.event_date) AS users_1d,
    (SELECT COUNT(DISTINCT a.user_id) FROM active a
        WHERE a.event_date BETWEEN days.event_date - 6 AND days.event_date) AS users_7d
FROM days
