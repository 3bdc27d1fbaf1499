WITH {typed_lines}
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM typed)) AS BIGINT) AS duplicate_orders FROM typed
