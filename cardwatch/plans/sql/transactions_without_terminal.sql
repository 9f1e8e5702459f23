-- Feed terminal ids found in no terminal snapshot, with their line counts.
SELECT terminal, count(*) AS row_count FROM transaction_feed t
WHERE terminal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terminal_feed f WHERE f.terminal_id = t.terminal)
GROUP BY terminal
