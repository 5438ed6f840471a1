{{company_pick}},
candidates AS (
  SELECT * FROM (
    SELECT a.account_id, a.tenant_id, 'company' AS object_type, p.n_objects AS n_matches, p.object_id,
           'custom_object_schema_to_company' AS link_type
    FROM accounts a JOIN company_pick p ON p.tenant = a.tenant_id
    UNION ALL
    SELECT a.account_id, a.tenant_id, 'contact', p.n_objects, p.object_id, 'custom_object_schema_to_contact'
    FROM accounts a JOIN contact_pick p ON p.cloud_tenant = a.tenant_id
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM account_links l WHERE l.account_id = c.account_id AND l.object_type = c.object_type)
)
