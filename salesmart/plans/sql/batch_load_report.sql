WITH {typed_lines}, {appended},
per AS (
  SELECT s.batch_id, o.load_order, s.status, s.total_errors, s.row_count AS source_records,
    CASE WHEN s.status = 'PASS' THEN CAST(coalesce(a.n, 0) AS BIGINT) END AS new_records
  FROM batch_status s JOIN load_orders o USING (batch_id)
    LEFT JOIN (SELECT batch_id, count(*) AS n FROM appended GROUP BY batch_id) a USING (batch_id)
)
SELECT batch_id, load_order, status, total_errors, source_records,
  CAST(source_records - new_records AS BIGINT) AS already_loaded, new_records,
  CAST((SELECT count(*) FROM order_fact) + sum(coalesce(new_records, 0)) OVER (ORDER BY load_order) AS BIGINT) AS fact_rows_after
FROM per ORDER BY load_order
