-- Per SKU under collated equality: lines, units and value at the current product price.
SELECT min(p.sku) AS sku, count(*) AS line_count, sum(i.quantity) AS units,
       coalesce(sum(i.quantity * p.price), 0)::DECIMAL(38,2) AS current_value
FROM wh_transaction_items i JOIN wh_products p USING (product_id)
GROUP BY lower(strip_accents(p.sku))
