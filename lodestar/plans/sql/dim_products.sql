SELECT product_id, product_name, category FROM raw_products
