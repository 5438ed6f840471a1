WITH {{snapshot}}
SELECT * FROM snap
