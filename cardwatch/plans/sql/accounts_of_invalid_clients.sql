-- Accounts of clients with an expired or blacklisted passport that has an expiry date.
WITH invalid AS (
  SELECT client_id, passport_num, passport_valid_to,
         last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
  FROM bank_clients
  WHERE DATE '2024-03-20' > passport_valid_to
     OR passport_num IN (SELECT passport_num FROM blacklist_feed WHERE passport_num IS NOT NULL)
)
SELECT a.account_num, i.passport_num, i.fio, i.phone
FROM bank_accounts a JOIN invalid i ON i.client_id = a.client
WHERE i.passport_valid_to IS NOT NULL
