SELECT tenant_id, date_id, loaded_at,
       CAST(date_diff('day', date_id + 1, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM facts_pql WHERE loaded_at AT TIME ZONE 'UTC' >= CAST(date_id + 2 AS TIMESTAMP)
