-- Each card's earliest valid transaction time and the number of valid lines at that time.
WITH tx AS (
  SELECT card_num, try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') AS ts
  FROM transaction_feed
  WHERE regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
    AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL
    AND card_num IS NOT NULL
),
firsts AS (SELECT card_num, min(ts) AS first_trans_date FROM tx GROUP BY card_num)
SELECT f.card_num, f.first_trans_date, count(*) AS transactions_at_first
FROM firsts f JOIN tx ON tx.card_num = f.card_num AND tx.ts = f.first_trans_date
GROUP BY f.card_num, f.first_trans_date
