WITH {{candidates}}
SELECT account_id, tenant_id, object_type, n_matches FROM candidates
