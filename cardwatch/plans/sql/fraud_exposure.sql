-- Hits, cards and money moved per passport and rule at 2024-03-20, over settled transactions.
WITH loaded AS (
SELECT trans_id, try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS trans_date, TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) AS amt, card_num, oper_type, oper_result, terminal,
       CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date
FROM transaction_feed WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
),
settled AS (
  SELECT DISTINCT l.* FROM loaded l
  JOIN (SELECT trans_id, max(coalesce(batch_date, DATE '0001-01-01')) AS latest FROM loaded GROUP BY trans_id) m
    ON m.trans_id = l.trans_id AND m.latest = coalesce(l.batch_date, DATE '0001-01-01')
  UNION ALL
  SELECT * FROM loaded WHERE trans_id IS NULL
),
invalid AS (
  SELECT client_id, passport_num, passport_valid_to,
         last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
  FROM bank_clients
  WHERE DATE '2024-03-20' > passport_valid_to
     OR passport_num IN (SELECT passport_num FROM blacklist_feed WHERE passport_num IS NOT NULL)
),
flagged AS (
  SELECT c.card_num, cl.passport_num AS passport, 'account' AS event_type
  FROM bank_cards c JOIN bank_accounts a USING (account_num) JOIN bank_clients cl ON cl.client_id = a.client
  WHERE DATE '2024-03-20' > a.valid_to
  UNION ALL
  SELECT c.card_num, i.passport_num, 'passport'
  FROM bank_cards c JOIN bank_accounts a USING (account_num) JOIN invalid i ON i.client_id = a.client
  WHERE i.passport_valid_to IS NOT NULL
)
SELECT passport, event_type, count(*) AS hits, count(DISTINCT card_num) AS cards,
       CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS DECIMAL(20, 2)) AS amt_total,
       min(trans_date) AS first_event_dt, max(trans_date) AS last_event_dt
FROM settled JOIN flagged USING (card_num) WHERE passport IS NOT NULL
GROUP BY ALL
