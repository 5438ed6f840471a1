WITH {{attempts}}
SELECT batch_id, op, run_date, last_attempt AS attempts, last_status, last_sent_at FROM per_batch WHERE NOT last_ok
