-- Terminal ids listed more than once within one snapshot date.
SELECT CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS snapshot_date, terminal_id, count(*) AS row_count
FROM terminal_feed WHERE terminal_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
