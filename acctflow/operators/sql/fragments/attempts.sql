att AS (
  SELECT batch_id, attempt, max(op) AS op, max(run_date) AS run_date, bool_or(ok) AS ok, max(status_code) AS status_code,
         max(sent_at) AS sent_at, max(body) AS body
  FROM responses GROUP BY batch_id, attempt
),
per_batch AS (
  SELECT batch_id, max(op) AS op, max(run_date) AS run_date, count(*) AS attempts,
         count(*) FILTER (WHERE status_code IS NULL) AS timeouts, max(attempt) AS last_attempt,
         arg_max_null(ok, attempt) AS last_ok, arg_max_null(status_code, attempt) AS last_status,
         arg_max_null(sent_at, attempt) AS last_sent_at
  FROM att GROUP BY batch_id
)
