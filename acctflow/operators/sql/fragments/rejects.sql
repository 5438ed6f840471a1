rejects AS (
  SELECT tenant_id, 'tenant_id' AS column_name, 'required' AS rule, CAST(NULL AS VARCHAR) AS value FROM conformed WHERE tenant_id IS NULL
  UNION ALL
  SELECT tenant_id, 'current_plan', 'enum', current_plan FROM conformed
  WHERE current_plan IS NOT NULL AND current_plan NOT IN
        ('free', 'pro', 'premium', 'premium_plus', 'team', 'business', 'enterprise', 'enterprise_basic')
  UNION ALL
  SELECT tenant_id, 'billing_cycle', 'enum', billing_cycle FROM conformed
  WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('year', 'month')
)
