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
m AS (
    SELECT event_date, event_type, COUNT(*) AS event_count, COUNT(DISTINCT user_id) AS unique_users
    FROM ev GROUP BY event_date, event_type
),
t AS (
    SELECT COALESCE(NULLIF(event_type, ''), 'unknown') AS type_key, SUM(event_count) AS n FROM m GROUP BY 1
)
SELECT
    CAST(COALESCE((SELECT SUM(event_count) FROM m), 0) AS BIGINT) AS total_events,
    COALESCE((SELECT map_from_entries(list((type_key, CAST(n AS BIGINT)))) FROM t), MAP {}) AS event_types,
    (SELECT CASE WHEN MIN(event_date) IS NULL THEN NULL ELSE
        {'start': strftime(MIN(event_date), '%Y-%m-%d'), 'end': strftime(MAX(event_date), '%Y-%m-%d')} END FROM m) AS date_range,
    CAST(COALESCE((SELECT SUM(unique_users) FROM m), 0) AS BIGINT) AS daily_unique_users_sum
