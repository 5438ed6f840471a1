SELECT tenant_id, date_id, count(*) AS n_rows,
       count(DISTINCT (total_apps, total_users, active_users, current_plan, sso_configured)) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM facts_pql WHERE tenant_id IS NOT NULL GROUP BY tenant_id, date_id
HAVING count(DISTINCT (total_apps, total_users, active_users, current_plan, sso_configured)) >= 2
