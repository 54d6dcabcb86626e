-- each purchase with its user's acquisition channel and cohort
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
)
SELECT p.payment_id, p.user_id, p.paid_at, p.amount, ft.channel, ft.cohort_month, CAST(CASE WHEN ft.user_id IS NOT NULL THEN (year(p.paid_at AT TIME ZONE 'UTC') * 12 + month(p.paid_at AT TIME ZONE 'UTC')) - (year(ft.cohort_month) * 12 + month(ft.cohort_month)) END AS INTEGER) AS age_months, ft.user_id IS NOT NULL AS matched FROM p LEFT JOIN ft USING (user_id)
