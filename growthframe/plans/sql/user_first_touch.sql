-- one row per known user: first-session attributes and a summary of their purchases
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS sessions,
           row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS k
    FROM s WHERE user_id IS NOT NULL
), p AS (
    SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
), buys AS (
    SELECT user_id, count(*) AS purchases, sum(amount) AS revenue, min(paid_at) AS first_purchase_at FROM p GROUP BY 1
)
SELECT f.user_id, f.session_start AS first_session_at,
       CAST(date_trunc('month', f.session_start AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
       lower(trim(f.channel)) AS channel, lower(trim(f.device)) AS device, f.region, f.campaign_id,
       CAST(f.sessions AS BIGINT) AS sessions, CAST(coalesce(b.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(18, 2)) AS revenue, b.first_purchase_at
FROM firsts f LEFT JOIN buys b USING (user_id)
WHERE f.k = 1
