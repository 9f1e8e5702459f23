-- The account dimension after a full refresh: the extract unchanged.
SELECT account_num, valid_to, client, create_dt, update_dt FROM bank_accounts
