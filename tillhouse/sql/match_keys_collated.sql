-- Each distinct incoming customer code with the id of its collated-equal stored customer.
WITH codes AS (SELECT DISTINCT customer.customer_code AS customer_code FROM txn_docs
               WHERE customer.customer_code IS NOT NULL)
SELECT k.customer_code, c.customer_id
FROM codes k LEFT JOIN wh_customers c
  ON lower(strip_accents(k.customer_code)) = lower(strip_accents(c.customer_code))
