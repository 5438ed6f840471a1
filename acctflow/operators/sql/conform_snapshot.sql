WITH {{conformed:date_id = DATE '2024-03-09'}}
SELECT c.*, strftime(c.last_logged_in, '%Y-%m-%dT00:00:00.000Z') AS last_logged_in_wire FROM conformed c
