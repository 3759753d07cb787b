WITH stg AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
            THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date, status
    FROM raw_orders
),
fact AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.status,
        CAST(SUM(CAST(i.quantity AS DECIMAL(20,0)) * i.price) AS DECIMAL(38,2)) AS order_amount
    FROM stg o JOIN raw_order_items i ON o.order_id = i.order_id
    GROUP BY o.order_id, o.customer_id, o.order_date, o.status
)
SELECT * FROM fact WHERE order_amount < 0
