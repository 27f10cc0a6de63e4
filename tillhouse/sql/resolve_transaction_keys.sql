-- Distinct documents whose store and customer codes both match stored codes, with their ids.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs)
SELECT d.src_file, d.rec_pos, d.transaction_code, s.store_id, c.customer_id
FROM d
JOIN wh_stores s ON lower(strip_accents(d.store.store_code)) = lower(strip_accents(s.store_code))
JOIN wh_customers c ON lower(strip_accents(d.customer.customer_code)) = lower(strip_accents(c.customer_code))
