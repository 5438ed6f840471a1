WITH {{snapshot:date_id = DATE '2024-03-09'}}
SELECT tenant_id, CASE WHEN tenant_id IN (SELECT tenant_id FROM accounts) THEN 'update' ELSE 'create' END AS op FROM snap
