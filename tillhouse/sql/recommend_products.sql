-- Up to five products per customer that they have not bought, by their lift with one they have.
WITH lines AS (
  SELECT DISTINCT transaction_id, product_id FROM wh_transaction_items
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (
  SELECT product_id, count(*) AS n FROM lines GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS q, b.product_id AS p, count(*) AS together
  FROM lines a JOIN lines b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id HAVING count(*) >= 3
), lifts AS (
  SELECT q, p, round(together * (SELECT count(*) FROM wh_transactions)::DOUBLE / (sp.n * sq.n), 6) AS lift
  FROM pairs JOIN sold sp ON sp.product_id = p JOIN sold sq ON sq.product_id = q
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM wh_transactions JOIN lines USING (transaction_id)
  WHERE customer_id IS NOT NULL
), candidates AS (
  SELECT customer_id, p AS product_id, lift AS score, q AS because_of
  FROM bought JOIN lifts ON q = product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = bought.customer_id AND o.product_id = p)
  QUALIFY row_number() OVER (PARTITION BY customer_id, p ORDER BY lift DESC, q) = 1
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS rank,
       product_id, score, because_of
FROM candidates
QUALIFY rank <= 5
