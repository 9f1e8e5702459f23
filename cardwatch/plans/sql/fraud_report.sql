-- Both rules at 2024-03-20: account-rule first hits, then passport-rule first hits.
WITH tx AS (
  SELECT source_file, trans_id, trans_date AS raw_date, amt AS raw_amt, card_num, oper_type, oper_result, terminal,
         try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS ts,
         TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) AS amount
  FROM transaction_feed
  WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
    AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
), invalid AS (
  SELECT client_id, passport_num, passport_valid_to,
         last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
  FROM bank_clients
  WHERE DATE '2024-03-20' > passport_valid_to
     OR passport_num IN (SELECT passport_num FROM blacklist_feed WHERE passport_num IS NOT NULL)
),
acc_hits AS (
  SELECT tx.ts AS event_dt, cl.passport_num AS passport,
         cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
  FROM tx
  JOIN bank_cards c ON c.card_num = tx.card_num
  JOIN bank_accounts a ON a.account_num = c.account_num AND DATE '2024-03-20' > a.valid_to
  LEFT JOIN bank_clients cl ON cl.client_id = a.client
),
pas_hits AS (
  SELECT tx.ts AS event_dt, i.passport_num AS passport, i.fio, i.phone
  FROM tx
  JOIN bank_cards c ON c.card_num = tx.card_num
  JOIN bank_accounts a ON a.account_num = c.account_num
  JOIN invalid i ON i.client_id = a.client
  WHERE i.passport_valid_to IS NOT NULL
)
SELECT h.event_dt, h.passport, h.fio, h.phone, 'account' AS event_type,
       TIMESTAMP '2024-03-21 06:00:00' AS report_dt, DATE '2024-03-20' AS as_of
FROM acc_hits h
JOIN (SELECT passport AS p, min(event_dt) AS first_dt FROM acc_hits
      WHERE passport IS NOT NULL GROUP BY passport) f
  ON h.passport = f.p AND h.event_dt = f.first_dt
UNION ALL
SELECT h.event_dt, h.passport, h.fio, h.phone, 'passport' AS event_type,
       TIMESTAMP '2024-03-21 06:00:00' AS report_dt, DATE '2024-03-20' AS as_of
FROM pas_hits h
JOIN (SELECT passport AS p, min(event_dt) AS first_dt FROM pas_hits
      WHERE passport IS NOT NULL GROUP BY passport) f
  ON h.passport = f.p AND h.event_dt = f.first_dt
