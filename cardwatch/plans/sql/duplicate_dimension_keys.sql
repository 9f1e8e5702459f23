-- Repeated or NULL primary keys of the three dimensions.
SELECT 'bank_clients' AS table_name, client_id AS key_value, count(*) AS row_count
FROM bank_clients GROUP BY client_id HAVING count(*) > 1 OR client_id IS NULL
UNION ALL
SELECT 'bank_accounts', account_num, count(*) FROM bank_accounts
GROUP BY account_num HAVING count(*) > 1 OR account_num IS NULL
UNION ALL
SELECT 'bank_cards', card_num, count(*) FROM bank_cards
GROUP BY card_num HAVING count(*) > 1 OR card_num IS NULL
