WITH {{snapshot}}
SELECT sq.tenant_id, max(sq.date) AS quota_date, arg_max_null(sq.user_groups_count, sq.date) AS user_groups_count
FROM snap_q sq WHERE (sq.tenant_id, sq.date) IN (SELECT tenant_id, date_id FROM q)
GROUP BY sq.tenant_id
