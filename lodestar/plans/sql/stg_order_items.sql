SELECT order_id, product_id, quantity, price FROM raw_order_items
