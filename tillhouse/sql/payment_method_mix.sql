-- Share of each payment method in every store's transactions.
SELECT t.store_id, s.store_code, t.payment_method, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY t.store_id) AS share
FROM wh_transactions t LEFT JOIN wh_stores s USING (store_id)
GROUP BY t.store_id, s.store_code, t.payment_method
