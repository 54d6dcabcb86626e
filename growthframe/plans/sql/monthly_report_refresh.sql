-- channel report for March 2026: sessions by their own channel, users and sales by acquisition channel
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
), fp AS (SELECT user_id, min(paid_at) AS first_purchase_at FROM p GROUP BY 1), m AS (SELECT * FROM s WHERE session_start >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND session_start < TIMESTAMPTZ '2026-04-01 00:00:00+00'), se AS (SELECT lower(trim(channel)) AS channel, count(*) AS sessions FROM m GROUP BY 1), au AS (SELECT ft.channel, count(*) AS active_users FROM (SELECT DISTINCT user_id FROM m WHERE user_id IS NOT NULL) x JOIN ft USING (user_id) GROUP BY 1), sa AS (SELECT coalesce(ft.channel, 'unknown') AS channel, count(DISTINCT p.user_id) AS buyers, count(*) AS purchases, sum(p.amount) AS revenue FROM p LEFT JOIN ft USING (user_id) WHERE p.paid_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND p.paid_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1), ch AS (SELECT channel FROM se UNION SELECT channel FROM au UNION SELECT channel FROM sa)
SELECT DATE '2026-03-01' AS month, ch.channel, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS revenue FROM ch LEFT JOIN se USING (channel) LEFT JOIN au USING (channel) LEFT JOIN sa USING (channel)
