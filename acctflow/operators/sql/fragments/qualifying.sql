q AS (
  SELECT * FROM facts_pql
  WHERE tenant_id IS NOT NULL AND tenant_id NOT LIKE '%_default'
    AND split_part(replace(tenant_id, '"', ''), '@', 2) NOT IN (SELECT domain FROM manual_public_email_domains)
)
