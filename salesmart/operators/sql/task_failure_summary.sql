SELECT entry_point, task_name, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS successes,
  CAST(count(*) FILTER (WHERE status = 'RETRY') AS BIGINT) AS retries,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS mean_seconds
FROM task_attempts GROUP BY entry_point, task_name
