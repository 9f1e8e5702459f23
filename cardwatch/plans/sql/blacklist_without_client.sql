-- Blacklisted passport numbers that match no client, with their row counts.
SELECT passport_num, count(*) AS row_count FROM blacklist_feed b
WHERE passport_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.passport_num = b.passport_num)
GROUP BY passport_num
