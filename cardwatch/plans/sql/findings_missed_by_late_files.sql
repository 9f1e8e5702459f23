-- First hits that each day's report of March 2024 lacks or dates too late, as transactions came in later files.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)),
tx AS (
  SELECT card_num, try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS ts, CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM transaction_feed WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
),
bl AS (SELECT passport_num, CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM blacklist_feed WHERE passport_num IS NOT NULL),
flagged AS (
  SELECT d.day, c.card_num, cl.passport_num AS passport, 'account' AS event_type
  FROM days d
  JOIN bank_accounts a ON d.day > a.valid_to
  JOIN bank_cards c ON c.account_num = a.account_num
  JOIN bank_clients cl ON cl.client_id = a.client
  UNION ALL
  SELECT d.day, c.card_num, cl.passport_num, 'passport'
  FROM days d
  JOIN bank_clients cl
    ON cl.passport_valid_to IS NOT NULL
   AND (d.day > cl.passport_valid_to
        OR EXISTS (SELECT 1 FROM bl WHERE bl.passport_num = cl.passport_num AND bl.batch_date <= d.day))
  JOIN bank_accounts a ON a.client = cl.client_id
  JOIN bank_cards c ON c.account_num = a.account_num
),
hits AS (
  SELECT f.day, f.passport, f.event_type, tx.ts, tx.batch_date, coalesce(tx.batch_date <= f.day, false) AS in_time
  FROM flagged f
  JOIN tx ON tx.card_num = f.card_num AND (tx.batch_date <= f.day OR CAST(tx.ts AS DATE) <= f.day)
  WHERE f.passport IS NOT NULL
),
firsts AS (
  SELECT day, passport, event_type, min(ts) FILTER (WHERE in_time) AS reported_dt, min(ts) AS actual_dt
  FROM hits GROUP BY ALL
)
SELECT f.day AS as_of, f.passport, f.event_type, f.reported_dt, f.actual_dt, min(h.batch_date) AS known_from
FROM firsts f
JOIN hits h ON h.day = f.day AND h.passport = f.passport AND h.event_type = f.event_type AND h.ts = f.actual_dt
WHERE f.reported_dt IS DISTINCT FROM f.actual_dt
GROUP BY ALL
