WITH {{snapshot:date_id = DATE '2024-03-09'}},
keys AS (SELECT tenant_id FROM snap WHERE tenant_id NOT IN (SELECT tenant_id FROM accounts))
SELECT 'company' AS object_type, c.id AS object_id, k.tenant_id FROM companies c JOIN keys k ON c.tenant = k.tenant_id
UNION ALL
SELECT 'contact', c.id, k.tenant_id FROM contacts c JOIN keys k ON c.cloud_tenant = k.tenant_id
