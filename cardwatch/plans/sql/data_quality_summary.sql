-- One issue count per data check.
WITH snaps AS (
  SELECT CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
       THEN CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS d, terminal_id FROM terminal_feed
),
bad_snaps AS (
  SELECT d FROM snaps GROUP BY d
  HAVING count(*) FILTER (WHERE terminal_id IS NULL) > 0
      OR count(terminal_id) > count(DISTINCT terminal_id)
)
SELECT 'rejected_transactions' AS check_name,
       (SELECT count(*) FROM transaction_feed WHERE NOT coalesce((regexp_full_match(trim(trans_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(trim(trans_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND regexp_full_match(replace(trim(amt), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
     AND TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10, 2)) IS NOT NULL), false)) AS issue_count
UNION ALL SELECT 'repeated_transaction_ids',
       (SELECT count(*) FROM (SELECT trans_id FROM transaction_feed WHERE trans_id IS NOT NULL
                              GROUP BY trans_id HAVING count(*) > 1))
UNION ALL SELECT 'unknown_cards',
       (SELECT count(*) FROM transaction_feed t WHERE card_num IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_cards c WHERE c.card_num = t.card_num))
UNION ALL SELECT 'unknown_terminals',
       (SELECT count(*) FROM transaction_feed t WHERE terminal IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM terminal_feed f WHERE f.terminal_id = t.terminal))
UNION ALL SELECT 'accounts_without_client',
       (SELECT count(*) FROM bank_accounts a WHERE client IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client))
UNION ALL SELECT 'cards_without_account',
       (SELECT count(*) FROM bank_cards c WHERE account_num IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_num = c.account_num))
UNION ALL SELECT 'blacklist_without_client',
       (SELECT count(*) FROM blacklist_feed b WHERE passport_num IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.passport_num = b.passport_num))
UNION ALL SELECT 'rejected_snapshots', (SELECT count(*) FROM bad_snaps)
