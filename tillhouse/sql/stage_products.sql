-- Distinct product rows of the line items with the position of their first arrival.
WITH d AS (SELECT DISTINCT ON (src_file, rec_pos) * FROM txn_docs),
e AS (SELECT src_file, rec_pos, unnest(line_items) AS item, unnest(range(len(line_items))) AS item_pos FROM d),
f AS (SELECT item.product_code, item.sku, item.category, item.unit_price, src_file, rec_pos, item_pos,
             row_number() OVER (PARTITION BY item.product_code, item.sku, item.category, item.unit_price
                                ORDER BY src_file, rec_pos, item_pos) AS k
      FROM e)
SELECT product_code, sku, category, unit_price, src_file, rec_pos, item_pos::INTEGER AS item_pos FROM f WHERE k = 1
