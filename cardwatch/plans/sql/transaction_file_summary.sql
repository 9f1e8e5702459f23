-- Per transaction file: lines, valid and rejected lines, distinct ids.
SELECT source_file, any_value(CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END) AS batch_date, count(*) AS row_count,
       count(*) FILTER (WHERE coalesce(regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL, false)) AS valid_count,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL, false)) AS rejected_count,
       count(DISTINCT trans_id) AS distinct_ids
FROM transaction_feed GROUP BY source_file
