SELECT 'facts_pql' AS table_name, 'current_plan' AS column_name, current_plan AS value, count(*) AS n_rows
FROM facts_pql
WHERE current_plan IS NOT NULL AND current_plan NOT IN
      ('free', 'pro', 'premium', 'premium_plus', 'team', 'business', 'enterprise', 'enterprise_basic')
GROUP BY current_plan
UNION ALL
SELECT 'facts_subscription_monthly', 'plan_billing_cycle', plan_billing_cycle, count(*)
FROM facts_subscription_monthly
WHERE plan_billing_cycle IS NOT NULL AND plan_billing_cycle NOT IN ('year', 'month')
GROUP BY plan_billing_cycle
