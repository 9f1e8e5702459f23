-- Cards on accounts expired at 2024-03-20, with the owner's details.
SELECT c.card_num, c.account_num, cl.passport_num,
       cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
FROM bank_cards c
JOIN bank_accounts a ON a.account_num = c.account_num AND DATE '2024-03-20' > a.valid_to
LEFT JOIN bank_clients cl ON cl.client_id = a.client
