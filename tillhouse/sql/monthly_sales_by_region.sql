-- Monthly transactions, sales and average basket per store region.
SELECT s.region, strftime(t.created_at, '%Y-%m') AS month, count(*) AS transactions,
       sum(t.total_amount)::DECIMAL(38,2) AS total_amount,
       round(sum(t.total_amount)::DECIMAL(38,6) / count(*), 2)::DECIMAL(38,2) AS avg_basket
FROM wh_transactions t JOIN wh_stores s USING (store_id)
WHERE t.created_at IS NOT NULL
GROUP BY s.region, strftime(t.created_at, '%Y-%m')
