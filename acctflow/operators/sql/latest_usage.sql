WITH {{snapshot}}
SELECT tenant_id, max(date_id) AS last_usage_date,
       arg_max_null(total_apps, date_id) AS total_apps, arg_max_null(total_users, date_id) AS total_users,
       arg_max_null(active_users, date_id) AS active_users, arg_max_null(current_plan, date_id) AS current_plan,
       arg_max_null(sso_configured, date_id) AS sso_configured
FROM snap_u GROUP BY tenant_id
