-- purchases, buyers and revenue by month, acquisition channel and region with every subtotal
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), ft AS (
    SELECT user_id, lower(trim(channel)) AS channel, region, campaign_id, session_start AS first_session_at,
           CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS cohort_month
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS k
          FROM s WHERE user_id IS NOT NULL) WHERE k = 1
), p AS (
    SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
), fp AS (SELECT user_id, min(paid_at) AS first_purchase_at FROM p GROUP BY 1), j AS (SELECT CAST(date_trunc('month', p.paid_at AT TIME ZONE 'UTC') AS DATE) AS month, coalesce(ft.channel, 'unknown') AS channel, ft.region, p.user_id, p.amount FROM p LEFT JOIN ft USING (user_id))
SELECT month, channel, region, CAST(grouping(month, channel, region) AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue FROM j GROUP BY CUBE (month, channel, region)
