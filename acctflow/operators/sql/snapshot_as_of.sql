WITH {{snapshot:date_id <= DATE '2024-03-31'}}
SELECT * FROM snap
