-- The lines the sequential gated load appends, with each batch's load position.
load_orders AS (
  SELECT batch_id, CAST(row_number() OVER (ORDER BY min(ingested_at), batch_id) AS INTEGER) AS load_order
  FROM order_feed GROUP BY batch_id
),
passing AS (
  SELECT e.*, o.load_order FROM enriched e JOIN batch_status s USING (batch_id) JOIN load_orders o USING (batch_id)
  WHERE s.status = 'PASS'
),
fresh AS (SELECT * FROM passing WHERE order_id NOT IN (SELECT order_id FROM order_fact)),
appended AS (
  SELECT * EXCLUDE (first_lo) FROM (
    SELECT *, min(load_order) OVER (PARTITION BY order_id) AS first_lo FROM fresh
  ) WHERE load_order = first_lo
),
fact_after AS (
  SELECT order_id, order_date, customer_id, product_id, category, quantity, unit_price, discount, store_id,
    payment_method, gross_sales, discount_amount, net_sales FROM order_fact
  UNION ALL
  SELECT order_id, order_date, customer_id, product_id, category, CAST(quantity AS BIGINT),
    CAST(unit_price AS DECIMAL(38,9)), CAST(discount AS DECIMAL(38,9)), store_id, payment_method,
    CAST(gross_sales AS DECIMAL(38,9)), CAST(discount_amount AS DECIMAL(38,9)), CAST(net_sales AS DECIMAL(38,9))
  FROM appended
)
