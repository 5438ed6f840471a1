WITH {{conformed:date_id = DATE '2024-03-09'}}, {{created:accepted}}, {{company_pick}}
SELECT n.account_id, n.tenant_id, 'contact' AS object_type, p.object_id, 'custom_object_schema_to_contact' AS link_type
FROM created n JOIN contact_pick p ON p.cloud_tenant = n.tenant_id
