WITH {{snapshot:date_id = DATE '2024-03-09'}}
SELECT * FROM accounts WHERE tenant_id NOT IN (SELECT tenant_id FROM snap)
