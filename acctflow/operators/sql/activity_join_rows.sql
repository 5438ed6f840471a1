WITH {{qualifying}}
SELECT q.tenant_id, count(DISTINCT q.rowid_) AS usage_rows, count(*) AS joined_rows, count(DISTINCT a.day_date) AS activity_days
FROM (SELECT *, row_number() OVER () AS rowid_ FROM q) q
LEFT JOIN facts_activity a ON a.tenant_id = q.tenant_id AND a.day_date = q.date_id
GROUP BY q.tenant_id
