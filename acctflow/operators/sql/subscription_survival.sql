WITH bills AS (
    SELECT tenant_id, CAST(date_trunc('month', month_dt) AS DATE) AS month, month_dt, mrr_usd,
           max(month_dt) OVER (PARTITION BY tenant_id, date_trunc('month', month_dt)) AS last_bill
    FROM facts_subscription_monthly),
paid AS (
    SELECT tenant_id, month FROM bills WHERE month_dt = last_bill GROUP BY tenant_id, month HAVING max(mrr_usd) > 0),
started AS (SELECT tenant_id, min(month) AS first FROM paid GROUP BY tenant_id),
plans AS (
    SELECT tenant_id, min(current_plan) AS plan FROM facts_pql p
    WHERE current_plan IS NOT NULL AND date_id = (
        SELECT min(date_id) FROM facts_pql q WHERE q.tenant_id = p.tenant_id AND q.current_plan IS NOT NULL)
    GROUP BY tenant_id),
observed AS (
    SELECT s.tenant_id, plan, k.month_no,
           NOT EXISTS (SELECT 1 FROM paid p WHERE p.tenant_id = s.tenant_id AND p.month = s.first + to_months(k.month_no)) AS lost,
           (SELECT count(*) FROM paid p WHERE p.tenant_id = s.tenant_id AND p.month < s.first + to_months(k.month_no)) = k.month_no AS at_risk
    FROM started s LEFT JOIN plans USING (tenant_id)
    CROSS JOIN (SELECT CAST(unnest(range(1, 240)) AS INTEGER) AS month_no) k
    WHERE s.first + to_months(k.month_no) <= (SELECT max(month_dt) FROM facts_subscription_monthly)),
months AS (
    SELECT plan, month_no, count(*) AS at_risk, count(*) FILTER (lost) AS lost FROM observed WHERE at_risk GROUP BY plan, month_no)
SELECT plan, month_no, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY plan ORDER BY month_no) AS survival
FROM months
