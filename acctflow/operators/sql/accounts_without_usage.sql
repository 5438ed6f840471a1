WITH {{qualifying}}
SELECT account_id, tenant_id,
       CASE WHEN tenant_id NOT IN (SELECT tenant_id FROM facts_pql WHERE tenant_id IS NOT NULL) THEN 'no_usage'
            WHEN tenant_id LIKE '%_default' THEN 'default_tenant' ELSE 'public_domain' END AS reason
FROM accounts WHERE tenant_id NOT IN (SELECT tenant_id FROM q)
