-- Passport numbers held by more than one client.
SELECT passport_num, count(*) AS client_count, min(client_id) AS min_client_id, max(client_id) AS max_client_id
FROM bank_clients WHERE passport_num IS NOT NULL
GROUP BY passport_num HAVING count(*) > 1
