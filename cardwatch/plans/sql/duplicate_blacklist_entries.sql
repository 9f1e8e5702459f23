-- Passports listed more than once on the blacklist.
SELECT passport_num, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM blacklist_feed WHERE passport_num IS NOT NULL
GROUP BY passport_num HAVING count(*) > 1
