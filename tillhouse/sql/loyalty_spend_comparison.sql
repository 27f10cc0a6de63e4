-- Customers in and out of the loyalty programme: purchases and spend.
SELECT c.loyalty_member, count(DISTINCT t.customer_id) AS customers, count(*) AS transactions,
       coalesce(sum(t.total_amount), 0)::DECIMAL(38,2) AS total_spend,
       round(coalesce(sum(t.total_amount), 0)::DECIMAL(38,6) / count(*), 2)::DECIMAL(38,2) AS avg_basket
FROM wh_transactions t JOIN wh_customers c USING (customer_id)
GROUP BY c.loyalty_member
