{{snapshot:{filter}}},
conformed AS (
  SELECT tenant_id, CAST(last_logged_in AS TIMESTAMP) AS last_logged_in, total_apps, total_users, active_users,
         current_mrr, current_plan, subscription_status, billing_cycle,
         CASE WHEN sso_configured THEN 'true' ELSE 'false' END AS sso_configured, user_groups_count
  FROM snap
),
bad AS (
  SELECT tenant_id FROM conformed
  WHERE tenant_id IS NULL
     OR (current_plan IS NOT NULL AND current_plan NOT IN
         ('free', 'pro', 'premium', 'premium_plus', 'team', 'business', 'enterprise', 'enterprise_basic'))
     OR (billing_cycle IS NOT NULL AND billing_cycle NOT IN ('year', 'month'))
),
accepted AS (SELECT * FROM conformed WHERE tenant_id NOT IN (SELECT tenant_id FROM bad WHERE tenant_id IS NOT NULL))
