WITH {typed_lines},
tagged AS (
  SELECT t.order_id IS NOT NULL AND t.order_id IN (SELECT order_id FROM order_fact WHERE order_id IS NOT NULL) AS known FROM typed t
)
SELECT CAST(count(*) AS BIGINT) AS source_records,
  CAST(count(*) FILTER (WHERE known) AS BIGINT) AS already_loaded,
  CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS new_records
FROM tagged
