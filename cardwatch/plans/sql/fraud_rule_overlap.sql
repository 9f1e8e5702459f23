-- Passports both rules report at 2024-03-20, with each rule's first hit time.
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
acc AS (
  SELECT cl.passport_num AS passport, min(tx.ts) AS account_first_dt
  FROM tx
  JOIN bank_cards c ON c.card_num = tx.card_num
  JOIN bank_accounts a ON a.account_num = c.account_num AND DATE '2024-03-20' > a.valid_to
  JOIN bank_clients cl ON cl.client_id = a.client
  WHERE cl.passport_num IS NOT NULL
  GROUP BY cl.passport_num
),
pas AS (
  SELECT i.passport_num AS passport, min(tx.ts) AS passport_first_dt
  FROM tx
  JOIN bank_cards c ON c.card_num = tx.card_num
  JOIN bank_accounts a ON a.account_num = c.account_num
  JOIN invalid i ON i.client_id = a.client
  WHERE i.passport_valid_to IS NOT NULL AND i.passport_num IS NOT NULL
  GROUP BY i.passport_num
)
SELECT acc.passport, acc.account_first_dt, pas.passport_first_dt FROM acc JOIN pas USING (passport)
