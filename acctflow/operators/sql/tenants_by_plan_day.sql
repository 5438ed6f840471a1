WITH {{qualifying}}
SELECT date_id, current_plan, count(DISTINCT tenant_id) AS tenants FROM q GROUP BY date_id, current_plan
