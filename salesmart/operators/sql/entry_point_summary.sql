WITH {runs}
SELECT entry_point, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS stopped,
  CAST(sum(retries) AS BIGINT) AS retries,
  avg(CAST(duration_seconds AS DOUBLE)) AS mean_duration_seconds
FROM runs GROUP BY entry_point
