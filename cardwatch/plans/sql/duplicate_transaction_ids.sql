-- Transaction ids on two or more feed lines, with files and distinct line contents.
SELECT trans_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal)) AS variants
FROM transaction_feed WHERE trans_id IS NOT NULL
GROUP BY trans_id HAVING count(*) > 1
