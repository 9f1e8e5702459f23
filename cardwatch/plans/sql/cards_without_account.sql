-- Cards whose account is not a known account.
SELECT card_num, account_num FROM bank_cards c
WHERE account_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_num = c.account_num)
