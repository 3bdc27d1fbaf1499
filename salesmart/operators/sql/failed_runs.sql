WITH {runs},
gave_up AS (
  SELECT run_id, arg_max(task_name, (started_at, attempt_id)) AS failed_task,
    arg_max(error_message, (started_at, attempt_id)) AS error_message
  FROM task_attempts WHERE status = 'FAILED' GROUP BY run_id
)
SELECT r.run_id, r.batch_id, r.entry_point, g.failed_task, g.error_message,
  r.batch_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM runs o WHERE o.batch_id = r.batch_id AND o.run_id <> r.run_id
      AND o.started_at > r.started_at AND o.status = 'SUCCESS') AS recovered
FROM runs r LEFT JOIN gave_up g USING (run_id) WHERE r.status = 'FAILED'
