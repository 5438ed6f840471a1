WITH {{attempts}},
parsed AS (
  SELECT batch_id, attempt,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.context.missingObjectPropertyValueCoordinates') = 'ARRAY'
              THEN CAST(json_extract(body, '$.context.missingObjectPropertyValueCoordinates') AS VARCHAR[]) END AS entries
  FROM att WHERE NOT ok
)
SELECT batch_id, attempt, CAST(i - 1 AS INTEGER) AS entry_no,
       CASE WHEN strpos(entries[i], 'tenant_id:') > 0 THEN split_part(entries[i], 'tenant_id:', 2) END AS missing_key
FROM parsed, range(1, len(entries) + 1) r(i)
WHERE entries IS NOT NULL
