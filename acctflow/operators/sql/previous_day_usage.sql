SELECT * FROM facts_pql WHERE date_id = DATE '2024-03-09'
