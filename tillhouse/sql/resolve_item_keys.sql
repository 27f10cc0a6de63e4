-- Line items whose transaction and product codes match stored codes, with their ids.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs),
e AS (SELECT src_file, rec_pos, transaction_code, unnest(line_items) AS item,
             unnest(range(len(line_items))) AS item_pos FROM d)
SELECT e.src_file, e.rec_pos, e.item_pos::INTEGER AS item_pos, t.transaction_id, p.product_id, e.item.quantity AS quantity
FROM e
JOIN wh_transactions t ON lower(strip_accents(e.transaction_code)) = lower(strip_accents(t.transaction_code))
JOIN wh_products p ON lower(strip_accents(e.item.product_code)) = lower(strip_accents(p.product_code))
