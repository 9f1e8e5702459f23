-- Accounts whose owner is not a known client.
SELECT account_num, client FROM bank_accounts a
WHERE client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
