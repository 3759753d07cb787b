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
f AS (
    SELECT event_date, user_id,
        MAX(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS v,
        MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
        MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS b
    FROM ev
    WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('page_view', 'add_to_cart', 'purchase')
    GROUP BY 1, 2
)
SELECT event_date, CAST(SUM(v) AS BIGINT) AS viewers, CAST(SUM(c) AS BIGINT) AS carters,
    CAST(SUM(b) AS BIGINT) AS buyers, CAST(SUM(v * b) AS BIGINT) AS viewed_and_bought
FROM f GROUP BY event_date
