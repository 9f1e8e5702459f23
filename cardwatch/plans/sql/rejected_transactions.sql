-- Lines whose time or amount cannot be read, with the reason.
SELECT source_file, trans_id, trans_date, amt,
       CASE WHEN regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'bad_amount' ELSE 'bad_date' END AS reason
FROM transaction_feed WHERE NOT coalesce(regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL, false)
