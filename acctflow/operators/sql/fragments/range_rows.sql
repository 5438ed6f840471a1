{{qualifying}},
rr_u AS (
  SELECT * FROM (
    SELECT q.*, row_number() OVER (PARTITION BY tenant_id, date_id
      ORDER BY loaded_at DESC, total_apps DESC NULLS LAST, total_users DESC NULLS LAST,
               active_users DESC NULLS LAST, current_plan DESC NULLS LAST, sso_configured DESC NULLS LAST) AS rn
    FROM q WHERE {filter}) WHERE rn = 1
),
rr_s AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY tenant_id, date_trunc('month', month_dt)
      ORDER BY month_dt DESC, mrr_usd DESC NULLS LAST, status DESC NULLS LAST, plan_billing_cycle DESC NULLS LAST) AS rn
    FROM facts_subscription_monthly f) WHERE rn = 1
),
rr_q AS (SELECT tenant_id, date, max(user_groups_count) AS user_groups_count FROM facts_quotas GROUP BY tenant_id, date),
rr_a AS (SELECT DISTINCT tenant_id, day_date FROM facts_activity),
rr AS (
  SELECT CAST(u.date_id + 1 AS DATE) AS run_date, u.tenant_id, a.day_date AS last_logged_in,
         u.total_apps, u.total_users, u.active_users, s.mrr_usd AS current_mrr, u.current_plan,
         s.status AS subscription_status, s.plan_billing_cycle AS billing_cycle, u.sso_configured, sq.user_groups_count
  FROM rr_u u
  LEFT JOIN rr_a a ON a.tenant_id = u.tenant_id AND a.day_date = u.date_id
  LEFT JOIN rr_s s ON s.tenant_id = u.tenant_id AND date_trunc('month', s.month_dt) = date_trunc('month', u.date_id)
  LEFT JOIN rr_q sq ON sq.tenant_id = u.tenant_id AND sq.date = u.date_id
)
