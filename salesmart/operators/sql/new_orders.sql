WITH {typed_lines}
SELECT e.* FROM enriched e
WHERE e.order_id IS NULL OR e.order_id NOT IN (SELECT order_id FROM order_fact WHERE order_id IS NOT NULL)
