WITH {typed_lines}
SELECT t.batch_id, f.business_date, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE f.business_date - t.order_date > 7) AS BIGINT) AS late_lines,
  CAST(max(f.business_date - t.order_date) AS INTEGER) AS max_days_late
FROM typed t JOIN feed_files f USING (batch_id)
GROUP BY t.batch_id, f.business_date
