SELECT * FROM facts_pql WHERE tenant_id IS NOT NULL AND tenant_id NOT LIKE '%_default'
