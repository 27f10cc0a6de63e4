-- Purchases, spend, first and last purchase and average basket per customer.
-- The average is rounded half away from zero in whole cents, using integer arithmetic.
WITH per AS (
  SELECT t.customer_id, c.customer_code, count(*) AS transactions,
         coalesce(sum(t.total_amount), 0)::DECIMAL(38,2) AS total_spend,
         min(t.created_at) AS first_purchase, max(t.created_at) AS last_purchase
  FROM wh_transactions t LEFT JOIN wh_customers c USING (customer_id)
  WHERE t.customer_id IS NOT NULL
  GROUP BY t.customer_id, c.customer_code
), cents AS (
  SELECT *, (total_spend * 100)::HUGEINT AS c FROM per
)
SELECT customer_id, customer_code, transactions, total_spend, first_purchase, last_purchase,
       ((CASE WHEN c >= 0 THEN (2 * c + transactions) // (2 * transactions)
              ELSE -((-2 * c + transactions) // (2 * transactions)) END)::DECIMAL(38,2)
        * 0.01::DECIMAL(3,2))::DECIMAL(38,2) AS avg_basket
FROM cents
