SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders,
  CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS duplicate_orders,
  min(order_date) AS first_date, max(order_date) AS last_date
FROM order_fact
