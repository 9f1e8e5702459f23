-- Each transaction's latest state, equal rows once; rows without an id all stay.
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
)
SELECT * FROM settled
