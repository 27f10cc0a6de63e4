-- Stored customers found by typed codes (trimmed, case and accents ignored).
SELECT r.request_id, c.*
FROM code_lookups r JOIN wh_customers c
  ON lower(strip_accents(regexp_replace(r.code, '^\s+|\s+$', '', 'g'))) = lower(strip_accents(c.customer_code))
WHERE r.kind = 'customer'
