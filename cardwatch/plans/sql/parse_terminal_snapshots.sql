-- Terminal snapshot rows tagged with the ddMMyyyy date of their file name.
SELECT CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address
FROM terminal_feed
