WITH {{attempts}}
SELECT run_date, op, count(*) AS batches, sum(attempts) AS attempts, count(*) FILTER (WHERE attempts > 1) AS retried,
       count(*) FILTER (WHERE last_ok) AS succeeded, count(*) - count(*) FILTER (WHERE last_ok) AS failed,
       sum(timeouts) AS timeouts
FROM per_batch GROUP BY run_date, op
