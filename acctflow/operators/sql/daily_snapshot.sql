WITH {{snapshot:date_id = DATE '2024-03-09'}}
SELECT * FROM snap
