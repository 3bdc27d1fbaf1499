WITH rows_per AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, line_no FROM order_feed) GROUP BY batch_id
),
checked AS (
  SELECT f.batch_id, f.source_kind, CAST(coalesce(r.n, 0) AS BIGINT) AS source_rows,
    CASE WHEN f.source_kind IS NULL OR f.source_kind NOT IN ('bucket', 'local') THEN 'unknown_kind'
         WHEN coalesce(r.n, 0) = 0 THEN 'missing' END AS problem
  FROM feed_files f LEFT JOIN rows_per r USING (batch_id)
)
SELECT *, problem IS NULL AS ok FROM checked
