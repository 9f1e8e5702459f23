-- Every valid transaction on a card of an account expired at 2024-03-20.
WITH tx AS (
  SELECT source_file, trans_id, trans_date AS raw_date, amt AS raw_amt, card_num, oper_type, oper_result, terminal,
         try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS ts,
         TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) AS amount
  FROM transaction_feed
  WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
    AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
)
SELECT tx.ts AS event_dt, cl.passport_num AS passport,
       cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
FROM tx
JOIN bank_cards c ON c.card_num = tx.card_num
JOIN bank_accounts a ON a.account_num = c.account_num AND DATE '2024-03-20' > a.valid_to
LEFT JOIN bank_clients cl ON cl.client_id = a.client
