WITH {{snapshot}}
SELECT current_plan, subscription_status, count(*) AS tenants, count(current_mrr) AS tenants_with_mrr,
       CAST(sum(current_mrr) AS DECIMAL(28, 2)) AS total_mrr
FROM snap GROUP BY current_plan, subscription_status
