-- cumulative revenue per acquired user by channel, cohort month and age (zero-filled ages)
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
), sizes AS (
    SELECT channel, cohort_month, count(*) AS cohort_size,
           (2026 * 12 + 6) - (year(cohort_month) * 12 + month(cohort_month)) AS last_age
    FROM ft GROUP BY 1, 2
), grid AS (
    SELECT channel, cohort_month, cohort_size, unnest(generate_series(0, last_age)) AS age FROM sizes WHERE last_age >= 0
), rev AS (
    SELECT ft.channel, ft.cohort_month,
           greatest((year(p.paid_at AT TIME ZONE 'UTC') * 12 + month(p.paid_at AT TIME ZONE 'UTC'))
                    - (year(ft.cohort_month) * 12 + month(ft.cohort_month)), 0) AS age,
           sum(p.amount) AS revenue
    FROM p JOIN ft USING (user_id) WHERE p.paid_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2, 3
), ltv AS (
    SELECT g.channel, g.cohort_month, CAST(g.age AS INTEGER) AS age, CAST(g.cohort_size AS BIGINT) AS cohort_size,
           CAST(coalesce(r.revenue, 0) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(coalesce(r.revenue, 0)) OVER (PARTITION BY g.channel, g.cohort_month ORDER BY g.age) AS DECIMAL(18, 2)) AS cum_revenue
    FROM grid g LEFT JOIN rev r ON r.channel = g.channel AND r.cohort_month = g.cohort_month AND r.age = g.age
)
SELECT channel, cohort_month, age, cohort_size, revenue, cum_revenue, CAST(cum_revenue AS DOUBLE) / cohort_size AS ltv FROM ltv
