SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, order_id) AS INTEGER) AS order_rank,
  order_id, order_date, category, quantity, gross_sales, discount_amount, net_sales, store_id, payment_method
FROM order_fact ORDER BY net_sales DESC, order_id LIMIT 5
