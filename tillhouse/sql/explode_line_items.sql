-- One row per basket element of each distinct document.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs),
e AS (SELECT src_file, rec_pos, transaction_code, unnest(line_items) AS item,
             unnest(range(len(line_items))) AS item_pos FROM d)
SELECT src_file, rec_pos, item_pos::INTEGER AS item_pos, transaction_code,
       item.product_code, item.sku, item.category, item.unit_price, item.quantity
FROM e
