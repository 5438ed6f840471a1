SELECT tenant AS tenant_key, 'company' AS object_type, count(*) AS n_objects, min(id) AS min_id, max(id) AS max_id
FROM companies WHERE tenant IS NOT NULL GROUP BY tenant HAVING count(*) >= 2
UNION ALL
SELECT cloud_tenant, 'contact', count(*), min(id), max(id)
FROM contacts WHERE cloud_tenant IS NOT NULL GROUP BY cloud_tenant HAVING count(*) >= 2
