-- Closed form of applying the daily sync for 2024-03-01 .. 2024-03-31 in order:
-- a property ends with its latest non-NULL accepted value, else the stored one;
-- the SSO flag comes from the latest accepted row of the tenant.
WITH {{range_rows:date_id BETWEEN DATE '2024-02-29' AND DATE '2024-03-30'}},
acc AS (
  SELECT run_date, tenant_id, CAST(last_logged_in AS TIMESTAMP) AS last_logged_in, total_apps, total_users,
         active_users, current_mrr, current_plan, subscription_status, billing_cycle,
         CASE WHEN sso_configured THEN 'true' ELSE 'false' END AS sso_configured, user_groups_count
  FROM rr
  WHERE (current_plan IS NULL OR current_plan IN
         ('free', 'pro', 'premium', 'premium_plus', 'team', 'business', 'enterprise', 'enterprise_basic'))
    AND (billing_cycle IS NULL OR billing_cycle IN ('year', 'month'))
),
latest AS (
  SELECT tenant_id,
         arg_max(last_logged_in, run_date) FILTER (WHERE last_logged_in IS NOT NULL) AS last_logged_in,
         arg_max(total_apps, run_date) FILTER (WHERE total_apps IS NOT NULL) AS total_apps,
         arg_max(total_users, run_date) FILTER (WHERE total_users IS NOT NULL) AS total_users,
         arg_max(active_users, run_date) FILTER (WHERE active_users IS NOT NULL) AS active_users,
         arg_max(current_mrr, run_date) FILTER (WHERE current_mrr IS NOT NULL) AS current_mrr,
         arg_max(current_plan, run_date) FILTER (WHERE current_plan IS NOT NULL) AS current_plan,
         arg_max(subscription_status, run_date) FILTER (WHERE subscription_status IS NOT NULL) AS subscription_status,
         arg_max(billing_cycle, run_date) FILTER (WHERE billing_cycle IS NOT NULL) AS billing_cycle,
         arg_max(sso_configured, run_date) AS sso_configured,
         arg_max(user_groups_count, run_date) FILTER (WHERE user_groups_count IS NOT NULL) AS user_groups_count
  FROM acc GROUP BY tenant_id
)
SELECT coalesce(a.account_id, sha256(l.tenant_id)) AS account_id, coalesce(a.tenant_id, l.tenant_id) AS tenant_id,
       coalesce(l.last_logged_in, a.last_logged_in) AS last_logged_in, coalesce(l.total_apps, a.total_apps) AS total_apps,
       coalesce(l.total_users, a.total_users) AS total_users, coalesce(l.active_users, a.active_users) AS active_users,
       coalesce(l.current_mrr, a.current_mrr) AS current_mrr, coalesce(l.current_plan, a.current_plan) AS current_plan,
       coalesce(l.subscription_status, a.subscription_status) AS subscription_status,
       coalesce(l.billing_cycle, a.billing_cycle) AS billing_cycle,
       coalesce(l.sso_configured, a.sso_configured) AS sso_configured,
       coalesce(l.user_groups_count, a.user_groups_count) AS user_groups_count
FROM accounts a FULL OUTER JOIN latest l ON a.tenant_id = l.tenant_id
