-- Basket elements with their document's transaction code and quantity.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs),
e AS (SELECT src_file, rec_pos, transaction_code, unnest(line_items) AS item,
             unnest(range(len(line_items))) AS item_pos FROM d)
SELECT src_file, rec_pos, item_pos::INTEGER AS item_pos, item.product_code, transaction_code, item.quantity
FROM e
