-- The card dimension after a full refresh: the extract unchanged.
SELECT card_num, account_num, create_dt, update_dt FROM bank_cards
