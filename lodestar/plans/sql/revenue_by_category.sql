WITH p AS (SELECT DISTINCT product_id, product_name, category FROM raw_products)
SELECT p.category, COUNT(*) AS lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
    CAST(COALESCE(SUM(CAST(i.quantity AS DECIMAL(20,0)) * i.price), 0) AS DECIMAL(38,2)) AS revenue
FROM raw_order_items i JOIN p ON i.product_id = p.product_id
GROUP BY p.category
