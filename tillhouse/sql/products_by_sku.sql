-- All stored products carrying a typed SKU.
SELECT r.request_id, p.*
FROM code_lookups r JOIN wh_products p
  ON lower(strip_accents(regexp_replace(r.code, '^\s+|\s+$', '', 'g'))) = lower(strip_accents(p.sku))
WHERE r.kind = 'sku'
