WITH {{qualifying}},
days AS (
  SELECT tenant_id, date_id, min(current_plan) AS plan FROM q GROUP BY tenant_id, date_id
  HAVING count(*) FILTER (WHERE current_plan IS NULL) = 0 AND min(current_plan) = max(current_plan)
),
seq AS (SELECT tenant_id, date_id, plan, lag(plan) OVER (PARTITION BY tenant_id ORDER BY date_id) AS prev FROM days)
SELECT tenant_id, date_id AS change_date, prev AS from_plan, plan AS to_plan FROM seq WHERE prev IS NOT NULL AND prev <> plan
