WITH b AS (SELECT tenant_id, (row_number() OVER (ORDER BY tenant_id) - 1) // 100 AS batch_no FROM accounts),
m AS (
  SELECT b.batch_no, 'company' AS object_type, c.id AS object_id, b.tenant_id FROM companies c JOIN b ON c.tenant = b.tenant_id
  UNION ALL
  SELECT b.batch_no, 'contact', c.id, b.tenant_id FROM contacts c JOIN b ON c.cloud_tenant = b.tenant_id
)
SELECT batch_no, object_type, object_id, tenant_id FROM (
  SELECT m.*, row_number() OVER (PARTITION BY batch_no, object_type ORDER BY object_id) AS rn FROM m) WHERE rn <= 100
