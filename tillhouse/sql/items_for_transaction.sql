-- Line items of each requested transaction with current product details.
SELECT r.request_id, t.transaction_id, i.item_id, i.product_id, p.product_code, p.sku, p.price, i.quantity
FROM code_lookups r
JOIN wh_transactions t
  ON lower(strip_accents(regexp_replace(r.code, '^\s+|\s+$', '', 'g'))) = lower(strip_accents(t.transaction_code))
JOIN wh_transaction_items i ON i.transaction_id = t.transaction_id
LEFT JOIN wh_products p ON p.product_id = i.product_id
WHERE r.kind = 'transaction'
