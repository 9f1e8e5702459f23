-- Terminals of the 2024-03-11 snapshot missing from the 2024-03-21 snapshot, old values.
WITH snap AS (SELECT CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS d, terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_feed),
old AS (SELECT * FROM snap WHERE d = DATE '2024-03-11'),
new AS (SELECT * FROM snap WHERE d = DATE '2024-03-21')
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM old
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.terminal_id = old.terminal_id)
