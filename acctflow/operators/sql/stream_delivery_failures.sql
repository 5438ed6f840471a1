WITH att AS (
  SELECT batch_id, attempt, max(op) AS op, max(sent_at) AS sent_at, bool_or(NOT ok) AS failed,
         bool_or(coalesce(status_code = 429, false)) AS rate_limited
  FROM responses GROUP BY batch_id, attempt
)
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, op, count(*) AS attempts,
       count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE rate_limited) AS rate_limited,
       count(DISTINCT batch_id) AS batches
FROM att GROUP BY hour, op
