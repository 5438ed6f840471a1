SELECT tenant_id, split_part(replace(tenant_id, '"', ''), '@', 2) AS email_domain, count(*) AS usage_rows
FROM facts_pql
WHERE tenant_id IS NOT NULL AND tenant_id NOT LIKE '%_default'
  AND split_part(replace(tenant_id, '"', ''), '@', 2) IN (SELECT domain FROM manual_public_email_domains WHERE domain IS NOT NULL)
GROUP BY tenant_id
