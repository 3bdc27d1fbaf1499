SELECT order_id, CAST(count(*) AS BIGINT) AS row_count,
  count(DISTINCT (order_date, customer_id, product_id, category, quantity, unit_price, discount, store_id,
    payment_method, gross_sales, discount_amount, net_sales)) = 1 AS identical
FROM order_fact GROUP BY order_id HAVING count(*) > 1
