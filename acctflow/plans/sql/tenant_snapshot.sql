-- Latest state per qualifying tenant, as one SQL statement over the five
-- registered tables.  :run_date is bound by the caller; with :all_history
-- true the day filters fall away and the result is the all-history snapshot.
-- Side tables are reduced to their join grain before the three left joins,
-- so no usage row fans out; ties resolve as in the DataFrame code.
WITH usage AS (
  SELECT tenant_id, date_id,
         max(struct(loaded_at, total_apps, total_users, active_users, current_plan, sso_configured)) AS u
  FROM facts_pql
  WHERE (:all_history OR date_id = date_sub(:run_date, 1))
    AND tenant_id NOT LIKE '%_default'
    AND split_part(replace(tenant_id, '"', ''), '@', 2) NOT IN (SELECT domain FROM manual_public_email_domains)
  GROUP BY tenant_id, date_id
),
act AS (
  SELECT DISTINCT tenant_id, day_date FROM facts_activity
  WHERE (:all_history OR day_date = date_sub(:run_date, 1))
),
sub AS (
  SELECT tenant_id, trunc(month_dt, 'MM') AS month,
         max(struct(month_dt, mrr_usd, status, plan_billing_cycle)) AS s
  FROM facts_subscription_monthly
  WHERE (:all_history OR month_dt BETWEEN trunc(date_sub(:run_date, 1), 'MM') AND last_day(date_sub(:run_date, 1)))
  GROUP BY tenant_id, trunc(month_dt, 'MM')
),
quo AS (
  SELECT tenant_id, date, max(user_groups_count) AS user_groups_count FROM facts_quotas
  WHERE (:all_history OR date = date_sub(:run_date, 1))
  GROUP BY tenant_id, date
),
per_tenant AS (
  SELECT usage.tenant_id AS tenant_id,
         max(act.day_date) AS last_logged_in,
         max_by(usage.u, usage.date_id) AS u,
         max_by(sub.s, sub.s.month_dt) AS s,
         max_by(quo.user_groups_count, quo.date) AS user_groups_count
  FROM usage
  LEFT JOIN act ON act.tenant_id = usage.tenant_id AND act.day_date = usage.date_id
  LEFT JOIN sub ON sub.tenant_id = usage.tenant_id AND sub.month = trunc(usage.date_id, 'MM')
  LEFT JOIN quo ON quo.tenant_id = usage.tenant_id AND quo.date = usage.date_id
  GROUP BY usage.tenant_id
)
SELECT tenant_id, last_logged_in, u.total_apps, u.total_users, u.active_users,
       s.mrr_usd AS current_mrr, u.current_plan, s.status AS subscription_status,
       s.plan_billing_cycle AS billing_cycle, u.sso_configured, user_groups_count
FROM per_tenant
