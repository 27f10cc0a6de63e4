-- Product pairs bought together in at least three transactions.
WITH lines AS (
  SELECT DISTINCT transaction_id, product_id FROM wh_transaction_items
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) / (SELECT count(*) FROM wh_transactions) AS support
FROM lines a JOIN lines b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 3
