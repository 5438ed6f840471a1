WITH {{snapshot}}
SELECT s.tenant_id, max(s.month_dt) AS subscription_month, arg_max_null(s.mrr_usd, s.month_dt) AS current_mrr,
       arg_max_null(s.status, s.month_dt) AS subscription_status,
       arg_max_null(s.plan_billing_cycle, s.month_dt) AS billing_cycle
FROM snap_s s
WHERE (s.tenant_id, date_trunc('month', s.month_dt)) IN (SELECT tenant_id, date_trunc('month', date_id) FROM q)
GROUP BY s.tenant_id
