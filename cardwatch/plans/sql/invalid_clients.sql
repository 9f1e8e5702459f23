-- Clients whose passport expired before 2024-03-20 or is blacklisted.
WITH listed AS (SELECT DISTINCT passport_num FROM blacklist_feed WHERE passport_num IS NOT NULL)
SELECT client_id, passport_num, passport_valid_to,
       last_name || ' ' || first_name || ' ' || patronymic AS fio, phone,
       coalesce(DATE '2024-03-20' > passport_valid_to, false) AS expired,
       coalesce(passport_num IN (SELECT passport_num FROM listed), false) AS blacklisted
FROM bank_clients
WHERE coalesce(DATE '2024-03-20' > passport_valid_to, false)
   OR passport_num IN (SELECT passport_num FROM listed)
