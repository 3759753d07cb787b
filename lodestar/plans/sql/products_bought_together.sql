WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE quantity > 0 AND product_id IS NOT NULL
),
own AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY x.product_id, y.product_id
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS rank FROM pairs)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.other_id, r.together,
    r.together / x.n AS confidence,
    r.together / x.n / (y.n / (SELECT COUNT(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN own x ON r.product_id = x.product_id JOIN own y ON r.other_id = y.product_id
WHERE r.rank <= 5
