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
counts AS (SELECT event_type, event_date, COUNT(*) AS n FROM ev WHERE event_ts IS NOT NULL GROUP BY ALL),
spans AS (SELECT event_type, MIN(event_date) AS first, (SELECT MAX(event_date) FROM counts) AS last FROM counts GROUP BY event_type),
dates AS (SELECT event_type, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date FROM spans),
daily AS (
    SELECT d.event_date, d.event_type, COALESCE(c.n, 0) AS event_count
    FROM dates d LEFT JOIN counts c ON d.event_date = c.event_date AND d.event_type IS NOT DISTINCT FROM c.event_type
),
usual AS (
    SELECT *, AVG(event_count) OVER (PARTITION BY event_type ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_count,
        ROW_NUMBER() OVER (PARTITION BY event_type ORDER BY event_date) AS nth
    FROM daily
)
SELECT event_date, event_type, event_count, usual_count, event_count < usual_count / 2 AS dropped FROM usual WHERE nth > 7
