SELECT DISTINCT order_id FROM order_fact
