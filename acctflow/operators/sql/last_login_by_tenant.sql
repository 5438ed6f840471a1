WITH {{qualifying}},
days AS (SELECT DISTINCT tenant_id, date_id FROM q),
act AS (SELECT DISTINCT tenant_id, day_date FROM facts_activity)
SELECT d.tenant_id, max(a.day_date) AS last_logged_in, count(a.day_date) AS login_days
FROM days d LEFT JOIN act a ON a.tenant_id = d.tenant_id AND a.day_date = d.date_id
GROUP BY d.tenant_id
