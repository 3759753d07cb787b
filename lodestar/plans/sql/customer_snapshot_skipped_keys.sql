WITH dedup AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, city, state, signup_date, extracted_at
    FROM customer_extracts
)
SELECT customer_id, timezone('UTC', extracted_at) AS extracted_at, COUNT(*) AS variants
FROM dedup
GROUP BY customer_id, extracted_at
HAVING COUNT(*) > 1
