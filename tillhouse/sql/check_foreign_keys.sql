-- Non-null references without a parent row, per orphan value.
SELECT 'wh_transactions.store_id' AS child, store_id AS orphan_id, count(*) AS child_rows
FROM wh_transactions WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM wh_stores WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'wh_transactions.customer_id', customer_id, count(*)
FROM wh_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'wh_transaction_items.transaction_id', transaction_id, count(*)
FROM wh_transaction_items WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM wh_transactions WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
UNION ALL
SELECT 'wh_transaction_items.product_id', product_id, count(*)
FROM wh_transaction_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM wh_products WHERE product_id IS NOT NULL)
GROUP BY product_id
