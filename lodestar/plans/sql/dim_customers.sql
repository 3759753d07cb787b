SELECT customer_id, upper(first_name) AS first_name, upper(last_name) AS last_name,
    lower(email) AS email, city, state, CASE WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
            THEN CAST(try_strptime(substr(signup_date, 1, 10), '%Y-%m-%d') AS DATE) END AS signup_date
FROM raw_customers
