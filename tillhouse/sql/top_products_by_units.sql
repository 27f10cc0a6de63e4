-- The five products with most units in each category.
WITH units AS (
  SELECT p.product_id, p.product_code, p.category, sum(i.quantity) AS units
  FROM wh_transaction_items i JOIN wh_products p USING (product_id)
  GROUP BY p.product_id, p.product_code, p.category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS rank FROM units
)
SELECT category, rank::INTEGER AS rank, product_id, product_code, units FROM ranked WHERE rank <= 5
