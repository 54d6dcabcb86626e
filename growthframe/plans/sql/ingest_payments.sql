-- one row per payment_id with an amount, labels normalised
SELECT DISTINCT payment_id, user_id, paid_at, amount, lower(trim(status)) AS status, lower(trim(method)) AS method,
       CAST(date_trunc('month', paid_at AT TIME ZONE 'UTC') AS DATE) AS paid_month,
       lower(trim(status)) = 'succeeded' AS is_purchase
FROM payments WHERE amount IS NOT NULL
