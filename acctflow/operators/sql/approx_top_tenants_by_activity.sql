SELECT tenant_id, count(*) AS est_rows FROM facts_activity GROUP BY tenant_id ORDER BY est_rows DESC, tenant_id LIMIT 20
