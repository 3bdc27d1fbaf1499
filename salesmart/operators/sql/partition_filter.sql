SELECT * FROM order_fact WHERE order_date = DATE '2024-12-24'
