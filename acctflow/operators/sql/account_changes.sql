WITH {{conformed:date_id = DATE '2024-03-09'}}, {{patched:conformed}},
pairs AS (
  SELECT a.tenant_id, p.property, p.old_value, p.new_value FROM accounts a JOIN patched n ON n.account_id = a.account_id,
  LATERAL (VALUES
    ('last_logged_in', strftime(a.last_logged_in AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(n.last_logged_in, '%Y-%m-%d %H:%M:%S')),
    ('total_apps', CAST(a.total_apps AS VARCHAR), CAST(n.total_apps AS VARCHAR)),
    ('total_users', CAST(a.total_users AS VARCHAR), CAST(n.total_users AS VARCHAR)),
    ('active_users', CAST(a.active_users AS VARCHAR), CAST(n.active_users AS VARCHAR)),
    ('current_mrr', CAST(a.current_mrr AS VARCHAR), CAST(n.current_mrr AS VARCHAR)),
    ('current_plan', a.current_plan, n.current_plan),
    ('subscription_status', a.subscription_status, n.subscription_status),
    ('billing_cycle', a.billing_cycle, n.billing_cycle),
    ('sso_configured', a.sso_configured, n.sso_configured),
    ('user_groups_count', CAST(a.user_groups_count AS VARCHAR), CAST(n.user_groups_count AS VARCHAR))
  ) p(property, old_value, new_value)
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
