WITH {{snapshot}},
lu AS (SELECT tenant_id, max(date_id) AS last_usage_date FROM q GROUP BY tenant_id),
ls AS (
  SELECT s.tenant_id, max(s.month_dt) AS subscription_month, arg_max_null(s.mrr_usd, s.month_dt) AS current_mrr,
         arg_max_null(s.status, s.month_dt) AS subscription_status
  FROM snap_s s WHERE (s.tenant_id, date_trunc('month', s.month_dt)) IN (SELECT tenant_id, date_trunc('month', date_id) FROM q)
  GROUP BY s.tenant_id
)
SELECT ls.tenant_id, lu.last_usage_date, ls.subscription_month, ls.current_mrr, ls.subscription_status,
       CAST((year(lu.last_usage_date) - year(ls.subscription_month)) * 12
            + month(lu.last_usage_date) - month(ls.subscription_month) AS INTEGER) AS months_behind
FROM ls JOIN lu USING (tenant_id)
WHERE date_trunc('month', ls.subscription_month) < date_trunc('month', lu.last_usage_date)
