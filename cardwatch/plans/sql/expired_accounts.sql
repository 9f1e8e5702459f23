-- Accounts expired at 2024-03-20 with their owner's passport, full name and phone.
SELECT a.account_num, a.valid_to, a.client, cl.passport_num,
       cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
FROM bank_accounts a
LEFT JOIN bank_clients cl ON cl.client_id = a.client
WHERE DATE '2024-03-20' > a.valid_to
