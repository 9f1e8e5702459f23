-- Feed card numbers unknown to the bank, with their line counts.
SELECT card_num, count(*) AS row_count FROM transaction_feed t
WHERE card_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_cards c WHERE c.card_num = t.card_num)
GROUP BY card_num
