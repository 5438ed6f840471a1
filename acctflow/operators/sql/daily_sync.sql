WITH {{conformed:date_id = DATE '2024-03-09'}}, {{patched:accepted}}, {{created:accepted}}
SELECT * FROM patched
UNION ALL SELECT * FROM created
UNION ALL SELECT * FROM accounts WHERE tenant_id NOT IN (SELECT tenant_id FROM accepted)
