-- Routed files modified after the end of the day following their business date.
WITH r AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name, modified_ts FROM landing_files
), routed AS (
  SELECT path, file_name, modified_ts,
         CASE WHEN suffix(file_name, '.txt') THEN 'transactions'
              WHEN starts_with(file_name, 'terminals_') THEN 'terminals'
              WHEN starts_with(file_name, 'passport_blacklist_') THEN 'blacklist' END AS feed,
         CASE WHEN regexp_full_match(regexp_extract(file_name, '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
              THEN CAST(try_strptime(regexp_extract(file_name, '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date
  FROM r
)
SELECT path, feed, batch_date, modified_ts,
       CAST(CAST(modified_ts AS DATE) - batch_date AS INTEGER) AS lag_days
FROM routed
WHERE feed IS NOT NULL AND batch_date IS NOT NULL
  AND modified_ts > CAST(batch_date + 2 AS TIMESTAMP)
