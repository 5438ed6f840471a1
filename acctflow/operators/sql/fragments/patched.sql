patched AS (
  SELECT a.account_id, a.tenant_id,
         coalesce(s.last_logged_in, a.last_logged_in) AS last_logged_in, coalesce(s.total_apps, a.total_apps) AS total_apps,
         coalesce(s.total_users, a.total_users) AS total_users, coalesce(s.active_users, a.active_users) AS active_users,
         coalesce(s.current_mrr, a.current_mrr) AS current_mrr, coalesce(s.current_plan, a.current_plan) AS current_plan,
         coalesce(s.subscription_status, a.subscription_status) AS subscription_status,
         coalesce(s.billing_cycle, a.billing_cycle) AS billing_cycle, s.sso_configured AS sso_configured,
         coalesce(s.user_groups_count, a.user_groups_count) AS user_groups_count
  FROM accounts a JOIN {filter} s ON s.tenant_id = a.tenant_id
)
