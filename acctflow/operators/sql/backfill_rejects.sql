WITH {{conformed}}, {{rejects}}
SELECT * FROM rejects
UNION ALL
SELECT tenant_id, 'tenant_id', 'unique', tenant_id FROM conformed
WHERE tenant_id IN (SELECT tenant_id FROM conformed GROUP BY tenant_id HAVING count(*) > 1)
   OR tenant_id IN (SELECT tenant_id FROM accounts)
