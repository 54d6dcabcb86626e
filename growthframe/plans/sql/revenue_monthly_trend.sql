-- monthly purchase revenue with change on the previous month and a three-month moving average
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
), months AS (SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) t(m)), agg AS (SELECT CAST(date_trunc('month', paid_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS purchases, sum(amount) AS revenue FROM p GROUP BY 1), m AS (SELECT month, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS revenue FROM months LEFT JOIN agg USING (month))
SELECT month, purchases, revenue, CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0 THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) - 1 END AS mom_change, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3 FROM m
