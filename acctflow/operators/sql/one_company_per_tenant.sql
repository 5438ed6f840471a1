SELECT tenant, count(*) AS n_companies, max(id) AS company_id FROM companies WHERE tenant IS NOT NULL GROUP BY tenant
