SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
            THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date, status, timezone('UTC', updated_at) AS updated_at
FROM raw_orders
