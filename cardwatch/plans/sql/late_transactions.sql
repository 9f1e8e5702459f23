-- Valid lines dated on a calendar day before their file's business date.
WITH t AS (
  SELECT source_file, trans_id, try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS ts, CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM transaction_feed WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
)
SELECT source_file, trans_id, ts AS trans_date, batch_date,
       CAST(batch_date - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM t WHERE CAST(ts AS DATE) < batch_date
