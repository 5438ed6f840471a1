SELECT cloud_tenant, count(*) AS n_contacts, max(id) AS contact_id FROM contacts WHERE cloud_tenant IS NOT NULL GROUP BY cloud_tenant
