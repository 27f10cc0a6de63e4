-- Monthly first-purchase cohorts and their active members in each later month.
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', created_at)::DATE AS month
  FROM wh_transactions WHERE created_at IS NOT NULL AND customer_id IS NOT NULL
), first AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, date_diff('month', f.cohort, m.month)::INTEGER AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN first f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, m.month
