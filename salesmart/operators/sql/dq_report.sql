WITH {typed_lines},
whole AS (
  SELECT CAST(sum(null_order_id) AS BIGINT) AS null_order_id, CAST(sum(null_order_date) AS BIGINT) AS null_order_date,
    CAST(sum(null_customer_id) AS BIGINT) AS null_customer_id, CAST(sum(null_product_id) AS BIGINT) AS null_product_id,
    CAST(sum(null_category) AS BIGINT) AS null_category, CAST(sum(null_quantity) AS BIGINT) AS null_quantity,
    CAST(sum(null_unit_price) AS BIGINT) AS null_unit_price, CAST(sum(null_discount) AS BIGINT) AS null_discount,
    CAST(sum(null_store_id) AS BIGINT) AS null_store_id, CAST(sum(null_payment_method) AS BIGINT) AS null_payment_method,
    CAST(sum(invalid_quantity) AS BIGINT) AS invalid_quantity, CAST(sum(invalid_price) AS BIGINT) AS invalid_price,
    CAST(sum(invalid_discount) AS BIGINT) AS invalid_discount,
    CAST((SELECT count(*) FROM typed) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM typed)) AS BIGINT) AS duplicate_orders
  FROM batch_reports
)
SELECT *, CAST(null_order_id + null_order_date + null_customer_id + null_product_id + null_category
    + null_quantity + null_unit_price + null_discount + null_store_id + null_payment_method
    + invalid_quantity + invalid_price + invalid_discount + duplicate_orders AS BIGINT) AS total_errors,
  CASE WHEN null_order_id + null_order_date + null_customer_id + null_product_id + null_category
    + null_quantity + null_unit_price + null_discount + null_store_id + null_payment_method
    + invalid_quantity + invalid_price + invalid_discount + duplicate_orders = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM whole
