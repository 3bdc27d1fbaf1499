WITH {typed_lines}, {appended}
SELECT s.batch_id, o.load_order, s.status, s.total_errors, s.row_count AS source_records,
  CASE WHEN s.status = 'PASS' THEN s.row_count END AS already_loaded,
  CASE WHEN s.status = 'PASS' THEN CAST(0 AS BIGINT) END AS new_records,
  CAST((SELECT count(*) FROM fact_after) AS BIGINT) AS fact_rows_after
FROM batch_status s JOIN load_orders o USING (batch_id) ORDER BY o.load_order
