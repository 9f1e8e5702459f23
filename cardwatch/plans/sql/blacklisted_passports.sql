-- Passports on the blacklist as of 2024-03-20: first listing date and number of rows.
WITH b AS (SELECT passport_num, CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM blacklist_feed)
SELECT passport_num, min(batch_date) AS first_listed, count(*) AS times_listed
FROM b WHERE batch_date <= DATE '2024-03-20' AND passport_num IS NOT NULL
GROUP BY passport_num
