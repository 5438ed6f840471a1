WITH {{conformed}}, {{created:accepted}}
SELECT * FROM created
