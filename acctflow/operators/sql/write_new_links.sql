WITH {{candidates}}
SELECT account_id, tenant_id, object_type, object_id, link_type FROM candidates
