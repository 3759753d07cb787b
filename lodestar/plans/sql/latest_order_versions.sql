SELECT order_id, customer_id, order_date, status, timezone('UTC', updated_at) AS updated_at FROM raw_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    status DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
