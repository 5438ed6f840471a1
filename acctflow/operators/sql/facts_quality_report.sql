SELECT 'facts_pql' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE tenant_id IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facts_pql)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT tenant_id, date_id FROM (SELECT DISTINCT tenant_id, date_id, total_apps, total_users,
                active_users, current_plan, sso_configured FROM facts_pql) GROUP BY tenant_id, date_id HAVING count(*) > 1))
         AS grain_conflicts
FROM facts_pql
UNION ALL
SELECT 'facts_activity', count(*), count(*) FILTER (WHERE tenant_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facts_activity)), NULL
FROM facts_activity
UNION ALL
SELECT 'facts_subscription_monthly', count(*), count(*) FILTER (WHERE tenant_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facts_subscription_monthly)),
       (SELECT count(*) FROM (SELECT tenant_id, date_trunc('month', month_dt) AS m FROM (SELECT DISTINCT * FROM facts_subscription_monthly)
                GROUP BY tenant_id, m HAVING count(*) > 1))
FROM facts_subscription_monthly
UNION ALL
SELECT 'facts_quotas', count(*), count(*) FILTER (WHERE tenant_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facts_quotas)),
       (SELECT count(*) FROM (SELECT tenant_id, date FROM (SELECT DISTINCT * FROM facts_quotas) GROUP BY tenant_id, date HAVING count(*) > 1))
FROM facts_quotas
