WITH latest AS (
    SELECT order_id, customer_id, order_date, status FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
            status DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS n
        FROM raw_orders) WHERE n = 1
),
states AS (SELECT customer_id, MAX(state) AS state FROM raw_customers GROUP BY customer_id),
categories AS (SELECT product_id, MAX(category) AS category FROM raw_products GROUP BY product_id)
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
        THEN try_strptime(substr(o.order_date, 1, 10), '%Y-%m-%d') END) AS DATE) AS month,
    s.state, c.category, o.status,
    COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers,
    CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units,
    CAST(COALESCE(SUM(CAST(i.quantity AS DECIMAL(20,0)) * i.price), 0) AS DECIMAL(38,2)) AS revenue
FROM latest o JOIN raw_order_items i ON o.order_id = i.order_id
LEFT JOIN states s ON o.customer_id = s.customer_id
LEFT JOIN categories c ON i.product_id = c.product_id
GROUP BY ALL
