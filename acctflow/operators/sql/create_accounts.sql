WITH {{conformed:date_id = DATE '2024-03-09'}}, {{created:accepted}}
SELECT * FROM created
