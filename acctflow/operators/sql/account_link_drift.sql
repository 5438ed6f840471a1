WITH l AS (SELECT DISTINCT account_id, tenant_id, object_type, object_id, link_type FROM account_links),
o AS (
  SELECT 'company' AS object_type, id, tenant AS object_tenant FROM companies
  UNION ALL SELECT 'contact', id, cloud_tenant FROM contacts
),
j AS (
  SELECT l.*, o.object_tenant, o.id IS NOT NULL AS found, a.account_id IS NOT NULL AS has_account, a.tenant_id AS account_tenant
  FROM l
  LEFT JOIN o ON o.object_type = l.object_type AND o.id = l.object_id
  LEFT JOIN accounts a ON a.account_id = l.account_id
)
SELECT account_id, tenant_id, object_type, object_id, link_type, 'account_missing' AS problem, object_tenant FROM j WHERE NOT has_account
UNION ALL
SELECT account_id, tenant_id, object_type, object_id, link_type, 'object_missing', object_tenant FROM j WHERE NOT found
UNION ALL
SELECT account_id, tenant_id, object_type, object_id, link_type, 'key_changed', object_tenant FROM j
WHERE found AND has_account AND object_tenant IS DISTINCT FROM account_tenant
UNION ALL
SELECT account_id, tenant_id, object_type, object_id, link_type, 'link_type', object_tenant FROM j
WHERE link_type IS DISTINCT FROM CASE object_type WHEN 'company' THEN 'custom_object_schema_to_company'
                                                  WHEN 'contact' THEN 'custom_object_schema_to_contact' END
