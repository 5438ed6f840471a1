{{qualifying}},
snap_u AS (
  SELECT * FROM (
    SELECT q.*, row_number() OVER (PARTITION BY tenant_id, date_id
      ORDER BY loaded_at DESC, total_apps DESC NULLS LAST, total_users DESC NULLS LAST,
               active_users DESC NULLS LAST, current_plan DESC NULLS LAST, sso_configured DESC NULLS LAST) AS rn
    FROM q WHERE {filter}) WHERE rn = 1
),
snap_s AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY tenant_id, date_trunc('month', month_dt)
      ORDER BY month_dt DESC, mrr_usd DESC NULLS LAST, status DESC NULLS LAST, plan_billing_cycle DESC NULLS LAST) AS rn
    FROM facts_subscription_monthly f) WHERE rn = 1
),
snap_q AS (SELECT tenant_id, date, max(user_groups_count) AS user_groups_count FROM facts_quotas GROUP BY tenant_id, date),
snap AS (
  SELECT u.tenant_id AS tenant_id,
         max(act.day_date) AS last_logged_in,
         arg_max_null(u.total_apps, u.date_id) AS total_apps,
         arg_max_null(u.total_users, u.date_id) AS total_users,
         arg_max_null(u.active_users, u.date_id) AS active_users,
         arg_max_null(s.mrr_usd, s.month_dt) AS current_mrr,
         arg_max_null(u.current_plan, u.date_id) AS current_plan,
         arg_max_null(s.status, s.month_dt) AS subscription_status,
         arg_max_null(s.plan_billing_cycle, s.month_dt) AS billing_cycle,
         arg_max_null(u.sso_configured, u.date_id) AS sso_configured,
         arg_max_null(sq.user_groups_count, sq.date) AS user_groups_count
  FROM snap_u u
  LEFT JOIN facts_activity act ON act.tenant_id = u.tenant_id AND act.day_date = u.date_id
  LEFT JOIN snap_s s ON s.tenant_id = u.tenant_id AND date_trunc('month', u.date_id) = date_trunc('month', s.month_dt)
  LEFT JOIN snap_q sq ON sq.tenant_id = u.tenant_id AND sq.date = u.date_id
  GROUP BY u.tenant_id
)
