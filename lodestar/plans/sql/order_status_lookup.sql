SELECT o.order_id, o.status, s.description, s.status IS NOT NULL AS known
FROM raw_orders o LEFT JOIN order_status s ON o.status = s.status
