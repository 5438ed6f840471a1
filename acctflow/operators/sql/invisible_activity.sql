SELECT a.tenant_id, count(*) AS invisible_rows, count(DISTINCT a.day_date) AS invisible_days, max(a.day_date) AS last_invisible_day
FROM facts_activity a
WHERE NOT EXISTS (SELECT 1 FROM facts_pql p WHERE p.tenant_id = a.tenant_id AND p.date_id = a.day_date)
GROUP BY a.tenant_id
