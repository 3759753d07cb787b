SELECT order_id, COUNT(*) AS versions FROM raw_orders
WHERE order_id NOT IN (SELECT order_id FROM raw_order_items WHERE order_id IS NOT NULL)
GROUP BY order_id
