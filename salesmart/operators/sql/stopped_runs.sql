WITH {runs},
stops AS (
  SELECT run_id, arg_max(task_name, (started_at, attempt_id)) AS stopped_task, max(started_at) AS stopped_at
  FROM task_attempts WHERE status = 'RUNNING' GROUP BY run_id
),
cand AS (
  SELECT s.run_id, o.run_id AS resumed_by, o.status AS resumed_status,
    row_number() OVER (PARTITION BY s.run_id ORDER BY o.started_at, o.run_id) AS rk
  FROM stops s JOIN runs r USING (run_id)
    JOIN runs o ON o.batch_id = r.batch_id AND o.run_id <> s.run_id AND o.started_at > s.stopped_at
  WHERE r.batch_id IS NOT NULL
)
SELECT s.run_id, r.batch_id, s.stopped_task, s.stopped_at, c.resumed_by, c.resumed_status
FROM stops s JOIN runs r USING (run_id) LEFT JOIN cand c ON c.run_id = s.run_id AND c.rk = 1
