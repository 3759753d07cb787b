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
uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM ev WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
),
cohort AS (SELECT user_id, MIN(week) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
    COUNT(*) AS users, MAX(s.cohort_size) AS cohort_size
FROM uw JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2
