-- One row per file position with the number of delivered copies.
SELECT src_file, rec_pos, any_value(transaction_code) AS transaction_code, count(*) AS copies
FROM txn_docs GROUP BY src_file, rec_pos
