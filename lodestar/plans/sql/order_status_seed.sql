SELECT status, description FROM order_status
