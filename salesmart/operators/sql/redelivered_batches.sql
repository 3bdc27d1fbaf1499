WITH tuples AS (
  SELECT DISTINCT batch_id, line_no, order_id, order_date, customer_id, product_id, category, quantity,
    unit_price, discount, store_id, payment_method FROM order_feed
),
sizes AS (SELECT batch_id, count(*) AS n FROM tuples GROUP BY batch_id),
firsts AS (SELECT batch_id, min(ingested_at) AS first_at FROM order_feed GROUP BY batch_id),
common AS (
  SELECT a.batch_id AS orig, b.batch_id AS later, count(*) AS shared
  FROM tuples a JOIN tuples b ON a.batch_id <> b.batch_id
    AND a.line_no IS NOT DISTINCT FROM b.line_no AND a.order_id IS NOT DISTINCT FROM b.order_id
    AND a.order_date IS NOT DISTINCT FROM b.order_date AND a.customer_id IS NOT DISTINCT FROM b.customer_id
    AND a.product_id IS NOT DISTINCT FROM b.product_id AND a.category IS NOT DISTINCT FROM b.category
    AND a.quantity IS NOT DISTINCT FROM b.quantity AND a.unit_price IS NOT DISTINCT FROM b.unit_price
    AND a.discount IS NOT DISTINCT FROM b.discount AND a.store_id IS NOT DISTINCT FROM b.store_id
    AND a.payment_method IS NOT DISTINCT FROM b.payment_method
  GROUP BY a.batch_id, b.batch_id
),
equal AS (
  SELECT c.later AS batch_id, c.orig AS original_batch_id, sb.n AS lines, fa.first_at AS orig_first
  FROM common c JOIN sizes sa ON sa.batch_id = c.orig JOIN sizes sb ON sb.batch_id = c.later
    JOIN firsts fa ON fa.batch_id = c.orig JOIN firsts fb ON fb.batch_id = c.later
  WHERE c.shared = sa.n AND c.shared = sb.n
    AND (fa.first_at < fb.first_at OR (fa.first_at = fb.first_at AND c.orig < c.later))
)
SELECT batch_id, original_batch_id, CAST(lines AS BIGINT) AS lines FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY orig_first, original_batch_id) AS rk FROM equal
) WHERE rk = 1
