WITH {{conformed}},
pairs AS (
  SELECT p.property, p.stored, p.fresh FROM accounts a JOIN conformed c ON c.tenant_id = a.tenant_id,
  LATERAL (VALUES
    ('last_logged_in', CAST(a.last_logged_in AT TIME ZONE 'UTC' AS VARCHAR), CAST(c.last_logged_in AS VARCHAR)),
    ('total_apps', CAST(a.total_apps AS VARCHAR), CAST(c.total_apps AS VARCHAR)),
    ('total_users', CAST(a.total_users AS VARCHAR), CAST(c.total_users AS VARCHAR)),
    ('active_users', CAST(a.active_users AS VARCHAR), CAST(c.active_users AS VARCHAR)),
    ('current_mrr', CAST(a.current_mrr AS VARCHAR), CAST(c.current_mrr AS VARCHAR)),
    ('current_plan', a.current_plan, c.current_plan),
    ('subscription_status', a.subscription_status, c.subscription_status),
    ('billing_cycle', a.billing_cycle, c.billing_cycle),
    ('sso_configured', a.sso_configured, c.sso_configured),
    ('user_groups_count', CAST(a.user_groups_count AS VARCHAR), CAST(c.user_groups_count AS VARCHAR))
  ) p(property, stored, fresh)
)
SELECT n.property, coalesce(c.compared, 0) AS compared, coalesce(c.differing, 0) AS differing,
       coalesce(c.stored_null, 0) AS stored_null
FROM (VALUES ('last_logged_in'), ('total_apps'), ('total_users'), ('active_users'), ('current_mrr'),
             ('current_plan'), ('subscription_status'), ('billing_cycle'), ('sso_configured'),
             ('user_groups_count')) n(property)
LEFT JOIN (
  SELECT property, count(*) AS compared, count(*) FILTER (WHERE stored IS DISTINCT FROM fresh) AS differing,
         count(*) FILTER (WHERE stored IS NULL AND fresh IS NOT NULL) AS stored_null
  FROM pairs GROUP BY property) c ON c.property = n.property
