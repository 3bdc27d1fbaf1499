-- Distinct feed lines (one per batch_id, line_no), every field typed; malformed values are null.
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY ingested_at) AS rn FROM order_feed
  ) WHERE rn = 1
),
typed AS (
  SELECT batch_id, line_no, order_id,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS order_date,
    customer_id, product_id, category,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(quantity), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(16,4)) END AS unit_price,
    CASE WHEN regexp_full_match(trim(discount), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(trim(discount) AS DECIMAL(9,6)) END AS discount,
    store_id, payment_method
  FROM lines
),
enriched AS (
  SELECT *,
    CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price, 2) AS DECIMAL(28,2)) AS gross_sales,
    CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * discount, 2) AS DECIMAL(28,2)) AS discount_amount,
    CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (CAST(1 AS DECIMAL(1,0)) - discount), 2) AS DECIMAL(28,2)) AS net_sales
  FROM typed
),
per_id AS (
  SELECT batch_id, order_id, count(*) AS n_lines,
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
    count(*) FILTER (WHERE category IS NULL) AS null_category,
    count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
    count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
    count(*) FILTER (WHERE discount IS NULL) AS null_discount,
    count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
    count(*) FILTER (WHERE payment_method IS NULL) AS null_payment_method,
    count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity,
    count(*) FILTER (WHERE unit_price < 0) AS invalid_price,
    count(*) FILTER (WHERE discount < 0 OR discount > 1) AS invalid_discount
  FROM typed GROUP BY batch_id, order_id
),
batch_reports AS (
  SELECT batch_id, CAST(sum(n_lines) AS BIGINT) AS row_count,
    CAST(sum(null_order_id) AS BIGINT) AS null_order_id, CAST(sum(null_order_date) AS BIGINT) AS null_order_date,
    CAST(sum(null_customer_id) AS BIGINT) AS null_customer_id, CAST(sum(null_product_id) AS BIGINT) AS null_product_id,
    CAST(sum(null_category) AS BIGINT) AS null_category, CAST(sum(null_quantity) AS BIGINT) AS null_quantity,
    CAST(sum(null_unit_price) AS BIGINT) AS null_unit_price, CAST(sum(null_discount) AS BIGINT) AS null_discount,
    CAST(sum(null_store_id) AS BIGINT) AS null_store_id, CAST(sum(null_payment_method) AS BIGINT) AS null_payment_method,
    CAST(sum(invalid_quantity) AS BIGINT) AS invalid_quantity, CAST(sum(invalid_price) AS BIGINT) AS invalid_price,
    CAST(sum(invalid_discount) AS BIGINT) AS invalid_discount,
    CAST(sum(n_lines) - count(*) AS BIGINT) AS duplicate_orders
  FROM per_id GROUP BY batch_id
),
batch_quality AS (
  SELECT *, CAST(null_order_id + null_order_date + null_customer_id + null_product_id + null_category
      + null_quantity + null_unit_price + null_discount + null_store_id + null_payment_method
      + invalid_quantity + invalid_price + invalid_discount + duplicate_orders AS BIGINT) AS total_errors
  FROM batch_reports
),
batch_status AS (
  SELECT *, CASE WHEN total_errors = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM batch_quality
)
