WITH {{company_pick}}
SELECT a.account_id, a.tenant_id, 'company' AS object_type, p.object_id, 'custom_object_schema_to_company' AS link_type
FROM accounts a JOIN company_pick p ON p.tenant = a.tenant_id
UNION ALL
SELECT a.account_id, a.tenant_id, 'contact', p.object_id, 'custom_object_schema_to_contact'
FROM accounts a JOIN contact_pick p ON p.cloud_tenant = a.tenant_id
