-- Transactions created in the first week of November 2025 (half-open).
SELECT * FROM wh_transactions
WHERE created_at >= TIMESTAMP '2025-11-01 00:00:00' AND created_at < TIMESTAMP '2025-11-08 00:00:00'
