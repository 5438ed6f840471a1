WITH {{range_rows:date_id BETWEEN DATE '2024-02-29' AND DATE '2024-03-30'}},
chk AS (
  SELECT run_date, tenant_id,
         (current_plan IS NOT NULL AND current_plan NOT IN
            ('free', 'pro', 'premium', 'premium_plus', 'team', 'business', 'enterprise', 'enterprise_basic'))
         OR (billing_cycle IS NOT NULL AND billing_cycle NOT IN ('year', 'month')) AS bad
  FROM rr
),
first_ok AS (
  SELECT tenant_id, min(run_date) AS d0 FROM chk
  WHERE NOT bad AND tenant_id NOT IN (SELECT tenant_id FROM accounts) GROUP BY tenant_id
),
per_day AS (
  SELECT c.run_date, count(*) AS snapshot_rows, count(*) FILTER (WHERE bad) AS rejected,
         count(*) FILTER (WHERE NOT bad AND f.d0 = c.run_date) AS created,
         count(*) FILTER (WHERE NOT bad AND (c.tenant_id IN (SELECT tenant_id FROM accounts) OR c.run_date > f.d0))
           AS updated
  FROM chk c LEFT JOIN first_ok f USING (tenant_id) GROUP BY c.run_date
),
days AS (
  SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS run_date
)
SELECT run_date, coalesce(snapshot_rows, 0) AS snapshot_rows, coalesce(rejected, 0) AS rejected,
       coalesce(created, 0) AS created, coalesce(updated, 0) AS updated,
       CAST((SELECT count(*) FROM accounts) + sum(coalesce(created, 0)) OVER (ORDER BY run_date) AS BIGINT) AS accounts_after
FROM days LEFT JOIN per_day USING (run_date)
