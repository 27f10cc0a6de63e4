-- Transactions by number of item rows, with their share of all transactions.
WITH sizes AS (
  SELECT t.transaction_id, count(i.item_id) AS n
  FROM wh_transactions t LEFT JOIN wh_transaction_items i USING (transaction_id)
  GROUP BY t.transaction_id
)
SELECT n::INTEGER AS basket_size, count(*) AS transactions,
       count(*) / (SELECT count(*) FROM wh_transactions) AS share
FROM sizes GROUP BY n
