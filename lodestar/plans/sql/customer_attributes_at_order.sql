WITH dedup AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, city, state, signup_date, extracted_at
    FROM customer_extracts
),
accepted AS (
    SELECT * FROM dedup
    QUALIFY COUNT(*) OVER (PARTITION BY customer_id, extracted_at) = 1
),
flagged AS (
    SELECT *,
        ROW_NUMBER() OVER w = 1
        OR email IS DISTINCT FROM LAG(email) OVER w
        OR city IS DISTINCT FROM LAG(city) OVER w
        OR state IS DISTINCT FROM LAG(state) OVER w AS is_new
    FROM accepted
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
history AS (
    SELECT customer_id, first_name, last_name, email, city, state, signup_date,
        sha256(CAST(customer_id AS VARCHAR) || '|' || CAST(epoch_us(extracted_at) AS VARCHAR)) AS scd_id,
        timezone('UTC', extracted_at) AS updated_at, timezone('UTC', extracted_at) AS valid_from,
        timezone('UTC', LEAD(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at)) AS valid_to
    FROM flagged WHERE is_new
)
SELECT o.order_id, o.customer_id, timezone('UTC', o.updated_at) AS updated_at, h.city, h.state, h.customer_id IS NOT NULL AS found
FROM raw_orders o LEFT JOIN history h
    ON o.customer_id = h.customer_id AND h.valid_from <= timezone('UTC', o.updated_at)
    AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', o.updated_at))
WHERE o.customer_id IS NOT NULL AND o.updated_at IS NOT NULL
