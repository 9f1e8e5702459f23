-- Clients whose passport is on the blacklist, with the number of listing rows.
SELECT cl.client_id, cl.passport_num, count(*) AS times_listed
FROM bank_clients cl JOIN blacklist_feed b ON b.passport_num = cl.passport_num
GROUP BY cl.client_id, cl.passport_num
