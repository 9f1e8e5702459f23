-- Clients whose passport expired before 2024-03-20, with the days since expiry.
SELECT client_id, passport_num, passport_valid_to,
       CAST(DATE '2024-03-20' - passport_valid_to AS INTEGER) AS days_expired
FROM bank_clients WHERE DATE '2024-03-20' > passport_valid_to
