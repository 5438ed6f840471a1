WITH {{qualifying}}
SELECT tenant_id, split_part(replace(tenant_id, '"', ''), '@', 2) AS email_domain, count(*) AS usage_rows,
       min(date_id) AS first_usage_date, max(date_id) AS last_usage_date
FROM q GROUP BY tenant_id
