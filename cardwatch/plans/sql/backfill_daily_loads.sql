-- Every day's report of March 2024, each over batches dated on or before that day.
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
acc_hits AS (
  SELECT d.day, tx.ts AS event_dt, cl.passport_num AS passport,
         cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
  FROM days d
  JOIN tx ON tx.batch_date <= d.day
  JOIN bank_cards c ON c.card_num = tx.card_num
  JOIN bank_accounts a ON a.account_num = c.account_num AND d.day > a.valid_to
  LEFT JOIN bank_clients cl ON cl.client_id = a.client
),
invalid AS (
  SELECT d.day, cl.client_id, cl.passport_num,
         cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
  FROM days d JOIN bank_clients cl
    ON cl.passport_valid_to IS NOT NULL
   AND (d.day > cl.passport_valid_to
        OR EXISTS (SELECT 1 FROM bl WHERE bl.passport_num = cl.passport_num AND bl.batch_date <= d.day))
),
pas_hits AS (
  SELECT i.day, tx.ts AS event_dt, i.passport_num AS passport, i.fio, i.phone
  FROM invalid i
  JOIN bank_accounts a ON a.client = i.client_id
  JOIN bank_cards c ON c.account_num = a.account_num
  JOIN tx ON tx.card_num = c.card_num AND tx.batch_date <= i.day
),
report AS (
  SELECT h.day, h.event_dt, h.passport, h.fio, h.phone, 'account' AS event_type FROM acc_hits h
  JOIN (SELECT day, passport, min(event_dt) AS m FROM acc_hits WHERE passport IS NOT NULL GROUP BY ALL) f
    ON f.day = h.day AND f.passport = h.passport AND f.m = h.event_dt
  UNION ALL
  SELECT h.day, h.event_dt, h.passport, h.fio, h.phone, 'passport' FROM pas_hits h
  JOIN (SELECT day, passport, min(event_dt) AS m FROM pas_hits WHERE passport IS NOT NULL GROUP BY ALL) f
    ON f.day = h.day AND f.passport = h.passport AND f.m = h.event_dt
)
SELECT event_dt, passport, fio, phone, event_type, CAST(day AS TIMESTAMP) + INTERVAL 23 HOUR AS report_dt, day AS as_of
FROM report
