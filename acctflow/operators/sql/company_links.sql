WITH {{conformed:date_id = DATE '2024-03-09'}}, {{created:accepted}}, {{company_pick}}
SELECT n.account_id, n.tenant_id, 'company' AS object_type, p.object_id, 'custom_object_schema_to_company' AS link_type
FROM created n JOIN company_pick p ON p.tenant = n.tenant_id
