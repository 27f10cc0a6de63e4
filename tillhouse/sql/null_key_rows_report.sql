-- Distinct documents with a null natural key and what a load does with them.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs),
n AS (SELECT *, coalesce(len(list_filter(line_items, lambda x: x.product_code IS NULL)), 0) AS nulls FROM d)
SELECT src_file, rec_pos,
       list_filter([CASE WHEN transaction_code IS NULL THEN 'transaction_code' END,
                    CASE WHEN store.store_code IS NULL THEN 'store_code' END,
                    CASE WHEN customer.customer_code IS NULL THEN 'customer_code' END,
                    CASE WHEN nulls > 0 THEN 'product_code' END], lambda x: x IS NOT NULL) AS null_fields,
       (store.store_code IS NULL OR customer.customer_code IS NULL) AS header_dropped,
       nulls::INTEGER AS null_code_items
FROM n
WHERE transaction_code IS NULL OR store.store_code IS NULL OR customer.customer_code IS NULL OR nulls > 0
