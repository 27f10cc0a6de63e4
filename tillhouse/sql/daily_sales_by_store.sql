-- Daily transactions, sales and tax per store.
SELECT t.store_id, s.store_code, CAST(t.created_at AS DATE) AS sales_date, count(*) AS transactions,
       sum(t.total_amount)::DECIMAL(38,2) AS total_amount, sum(t.tax)::DECIMAL(38,2) AS tax
FROM wh_transactions t LEFT JOIN wh_stores s USING (store_id)
GROUP BY t.store_id, s.store_code, CAST(t.created_at AS DATE)
