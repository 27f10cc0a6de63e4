-- Each requested customer's transactions in time order.
SELECT r.request_id, c.customer_id, t.transaction_id, t.transaction_code, t.created_at, t.total_amount,
       row_number() OVER (PARTITION BY r.request_id ORDER BY t.created_at NULLS LAST, t.transaction_id)::INTEGER AS seq
FROM code_lookups r
JOIN wh_customers c
  ON lower(strip_accents(regexp_replace(r.code, '^\s+|\s+$', '', 'g'))) = lower(strip_accents(c.customer_code))
JOIN wh_transactions t ON t.customer_id = c.customer_id
WHERE r.kind = 'customer'
