WITH {typed_lines}
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE category IS NULL) AS null_category,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
  count(*) FILTER (WHERE discount IS NULL) AS null_discount,
  count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
  count(*) FILTER (WHERE payment_method IS NULL) AS null_payment_method
FROM typed
