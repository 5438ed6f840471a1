SELECT date_trunc('hour', event_at AT TIME ZONE 'UTC') AS hour, count(*) AS events,
       count(DISTINCT (tenant_id, user_id, day_date, event_at, loaded_at)) AS distinct_events,
       count(DISTINCT tenant_id) AS tenants, count(DISTINCT (tenant_id, user_id)) AS users
FROM facts_activity GROUP BY hour
