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
),
counts AS (
    SELECT 'not_null_dim_customers_customer_id' AS test_name,
        (SELECT COUNT(*) FROM raw_customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'not_null_fct_orders_order_id', (SELECT COUNT(*) FROM fact WHERE order_id IS NULL)
    UNION ALL SELECT 'unique_dim_customers_customer_id', (SELECT COUNT(*) FROM (
        SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'unique_fct_orders_order_id', (SELECT COUNT(*) FROM (
        SELECT order_id FROM fact WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'relationships_fct_orders_customer_id', (SELECT COUNT(*) FROM fact f
        WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = f.customer_id))
    UNION ALL SELECT 'no_negative_order_amount', (SELECT COUNT(*) FROM fact WHERE order_amount < 0)
)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
