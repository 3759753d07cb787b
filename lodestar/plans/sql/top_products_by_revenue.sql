WITH p AS (SELECT DISTINCT product_id, product_name, category FROM raw_products),
r AS (
    SELECT p.category, p.product_id, MAX(p.product_name) AS product_name,
        CAST(COALESCE(SUM(CAST(i.quantity AS DECIMAL(20,0)) * i.price), 0) AS DECIMAL(38,2)) AS revenue
    FROM raw_order_items i JOIN p ON i.product_id = p.product_id
    GROUP BY p.category, p.product_id
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM r
) WHERE rank <= 10
