company_pick AS (SELECT tenant, count(*) AS n_objects, max(id) AS object_id FROM companies WHERE tenant IS NOT NULL GROUP BY tenant),
contact_pick AS (SELECT cloud_tenant, count(*) AS n_objects, max(id) AS object_id FROM contacts WHERE cloud_tenant IS NOT NULL GROUP BY cloud_tenant)
