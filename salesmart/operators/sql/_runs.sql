-- One audit record per run of the step attempt log.
last_step AS (
  SELECT run_id, task_name, arg_max(status, (started_at, attempt_id)) AS last_status
  FROM task_attempts GROUP BY run_id, task_name
),
steps AS (
  SELECT run_id, map_from_entries(list((task_name, last_status))) AS task_status,
    max(CASE WHEN task_name = 'quality_check' THEN last_status END) AS q_last,
    bool_or(task_name = 'quality_check') AS has_q
  FROM last_step GROUP BY run_id
),
run_base AS (
  SELECT run_id, max(batch_id) AS batch_id, max(entry_point) AS entry_point, min(started_at) AS started_at,
    CASE WHEN count(*) FILTER (WHERE status = 'RUNNING') = 0 THEN max(finished_at) END AS finished_at,
    count(*) FILTER (WHERE status = 'RUNNING') AS running,
    CAST(count(*) FILTER (WHERE status = 'RETRY') AS BIGINT) AS retries,
    CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_tasks,
    arg_max(error_message, (started_at, attempt_id)) FILTER (WHERE error_message IS NOT NULL) AS error_message
  FROM task_attempts GROUP BY run_id
),
runs AS (
  SELECT r.run_id, r.batch_id, r.entry_point, r.started_at, r.finished_at,
    CAST(CAST((epoch_us(r.finished_at) - epoch_us(r.started_at) + 5000) // 10000 AS DECIMAL(36,0))
      * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(20,2)) AS duration_seconds,
    r.retries, r.failed_tasks, s.task_status,
    CASE WHEN r.running > 0 THEN 'RUNNING' WHEN r.failed_tasks > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    CASE WHEN NOT coalesce(s.has_q, false) THEN 'NOT_RUN' WHEN s.q_last = 'SUCCESS' THEN 'PASS' ELSE 'FAIL' END AS quality_status,
    r.error_message
  FROM run_base r LEFT JOIN steps s USING (run_id)
)
