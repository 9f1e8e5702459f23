-- Per snapshot date: rows, NULL ids, repeated ids, and whether the snapshot is accepted.
WITH s AS (SELECT CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS snapshot_date, terminal_id FROM terminal_feed),
rep AS (SELECT snapshot_date, count(*) AS repeated_ids FROM (
          SELECT snapshot_date, terminal_id FROM s WHERE terminal_id IS NOT NULL
          GROUP BY ALL HAVING count(*) > 1) GROUP BY snapshot_date)
SELECT s.snapshot_date, count(*) AS row_count, count(*) FILTER (WHERE terminal_id IS NULL) AS null_ids,
       coalesce(any_value(rep.repeated_ids), 0) AS repeated_ids,
       count(*) FILTER (WHERE terminal_id IS NULL) = 0 AND coalesce(any_value(rep.repeated_ids), 0) = 0 AS accepted
FROM s LEFT JOIN rep USING (snapshot_date)
GROUP BY s.snapshot_date
