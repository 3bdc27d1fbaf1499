WITH {typed_lines}, {appended}
SELECT t.batch_id, t.line_no, t.order_id, f.source_uri,
  CASE WHEN s.status = 'FAIL' THEN 'REJECTED'
    WHEN a.batch_id = t.batch_id AND a.line_no = t.line_no THEN 'LOADED' ELSE 'SKIPPED' END AS outcome,
  EXISTS (SELECT 1 FROM order_fact h WHERE h.order_id = t.order_id) AS in_history,
  a.batch_id AS stored_batch_id, a.line_no AS stored_line_no
FROM typed t JOIN batch_status s ON s.batch_id = t.batch_id
  LEFT JOIN appended a ON a.order_id = t.order_id
  LEFT JOIN feed_files f ON f.batch_id = t.batch_id
