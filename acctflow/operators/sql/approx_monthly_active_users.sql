SELECT tenant_id, CAST(date_trunc('month', day_date) AS DATE) AS month, count(DISTINCT user_id) AS active_users
FROM facts_activity GROUP BY tenant_id, month
