WITH {{conformed:date_id = DATE '2024-03-09'}}, {{patched:accepted}}
SELECT * FROM patched
