-- resolved ad spend per channel and month divided by users first seen in it
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), ft AS (
    SELECT user_id, lower(trim(channel)) AS channel, region, campaign_id, session_start AS first_session_at,
           CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS cohort_month
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS k
          FROM s WHERE user_id IS NOT NULL) WHERE k = 1
), p AS (
    SELECT DISTINCT payment_id, user_id, paid_at, amount, lower(trim(method)) AS method FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
), spend AS (
    SELECT spend_date, campaign_id, lower(trim(channel)) AS channel, cost
    FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS k FROM ad_spend)
    WHERE k = 1 AND cost IS NOT NULL
), cac AS (
    SELECT coalesce(a.channel, b.channel) AS channel, coalesce(a.month, b.month) AS month, a.spend,
           CAST(coalesce(b.new_users, 0) AS BIGINT) AS new_users,
           CASE WHEN coalesce(b.new_users, 0) > 0 THEN CAST(a.spend AS DOUBLE) / b.new_users END AS cac
    FROM (SELECT channel, CAST(date_trunc('month', spend_date) AS DATE) AS month, CAST(sum(cost) AS DECIMAL(18, 2)) AS spend
          FROM spend GROUP BY 1, 2) a
    FULL OUTER JOIN (SELECT channel, cohort_month AS month, count(*) AS new_users FROM ft GROUP BY 1, 2) b
      ON a.channel = b.channel AND a.month = b.month
)
SELECT channel, month, spend, new_users, cac FROM cac
