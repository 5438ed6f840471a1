WITH {{range_rows:date_id BETWEEN DATE '2024-02-29' AND DATE '2024-03-30'}}
SELECT * FROM rr
