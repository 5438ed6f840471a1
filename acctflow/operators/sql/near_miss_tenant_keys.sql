WITH n AS (SELECT lower(regexp_replace(replace(tenant_id, '"', ''), '^\s+|\s+$', '', 'g')) AS norm, min(tenant_id) AS account_tenant_id FROM accounts GROUP BY norm),
o AS (
  SELECT 'company' AS object_type, id AS object_id, tenant FROM companies
  WHERE tenant IS NOT NULL AND tenant NOT IN (SELECT tenant_id FROM accounts)
  UNION ALL
  SELECT 'contact', id, cloud_tenant FROM contacts
  WHERE cloud_tenant IS NOT NULL AND cloud_tenant NOT IN (SELECT tenant_id FROM accounts)
)
SELECT o.object_type, o.object_id, o.tenant, n.account_tenant_id FROM o JOIN n ON n.norm = lower(regexp_replace(replace(o.tenant, '"', ''), '^\s+|\s+$', '', 'g'))
