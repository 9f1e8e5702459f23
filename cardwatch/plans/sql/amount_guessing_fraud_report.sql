-- Each passport's first success after three rejections of ever smaller amounts within 20 minutes.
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
runs AS (
  SELECT *, lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2, lag(amt, 3) OVER w AS a3,
         lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(trans_date, 3) OVER w AS began
  FROM settled WHERE card_num IS NOT NULL
  WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id NULLS FIRST, amt, oper_result NULLS FIRST)
),
owners AS (
  SELECT c.card_num, cl.passport_num AS passport, cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
  FROM bank_cards c JOIN bank_accounts a USING (account_num) JOIN bank_clients cl ON cl.client_id = a.client
  WHERE cl.passport_num IS NOT NULL
),
hits AS (
  SELECT r.trans_date AS event_dt, o.passport, o.fio, o.phone FROM runs r JOIN owners o USING (card_num)
  WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
    AND a3 > a2 AND a2 > a1 AND a1 > amt AND trans_date <= began + INTERVAL 20 MINUTE
)
SELECT event_dt, passport, fio, phone, 'amount' AS event_type FROM hits
QUALIFY rank() OVER (PARTITION BY passport ORDER BY event_dt) = 1
