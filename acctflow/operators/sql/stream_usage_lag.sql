SELECT date_id, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at AT TIME ZONE 'UTC' >= CAST(date_id + 2 AS TIMESTAMP)) AS late_rows,
       CAST(floor(date_diff('second', CAST(date_id AS TIMESTAMP), max(loaded_at) AT TIME ZONE 'UTC') / 3600.0) AS BIGINT)
         AS max_lag_hours
FROM facts_pql GROUP BY date_id
