created AS (
  SELECT sha256(tenant_id) AS account_id, * FROM {filter} WHERE tenant_id NOT IN (SELECT tenant_id FROM accounts)
)
