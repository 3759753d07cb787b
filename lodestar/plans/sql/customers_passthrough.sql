SELECT customer_id, first_name, last_name, email, city, state, signup_date FROM raw_customers
