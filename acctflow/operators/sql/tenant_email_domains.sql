SELECT tenant_id, split_part(replace(tenant_id, '"', ''), '@', 2) AS email_domain,
       split_part(replace(tenant_id, '"', ''), '@', 2) IN (SELECT domain FROM manual_public_email_domains) AS is_public
FROM (SELECT DISTINCT tenant_id FROM facts_pql WHERE tenant_id IS NOT NULL)
