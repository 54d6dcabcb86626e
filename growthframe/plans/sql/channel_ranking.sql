-- paid channels ranked by ROMI at age 6 over cohorts 2025-01..2025-12 (old enough to reach it)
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
), cac AS (
    SELECT coalesce(a.channel, b.channel) AS channel, coalesce(a.month, b.month) AS month, a.spend,
           CAST(coalesce(b.new_users, 0) AS BIGINT) AS new_users,
           CASE WHEN coalesce(b.new_users, 0) > 0 THEN CAST(a.spend AS DOUBLE) / b.new_users END AS cac
    FROM (SELECT channel, CAST(date_trunc('month', spend_date) AS DATE) AS month, CAST(sum(cost) AS DECIMAL(18, 2)) AS spend
          FROM spend GROUP BY 1, 2) a
    FULL OUTER JOIN (SELECT channel, cohort_month AS month, count(*) AS new_users FROM ft GROUP BY 1, 2) b
      ON a.channel = b.channel AND a.month = b.month
), el AS (SELECT * FROM ltv WHERE (year(cohort_month) * 12 + month(cohort_month)) + 6 <= 2026 * 12 + 6), rv AS (SELECT channel, sum(revenue) AS revenue FROM el WHERE age <= 6 GROUP BY 1), nu AS (SELECT channel, count(*) AS new_users FROM ft WHERE (year(cohort_month) * 12 + month(cohort_month)) + 6 <= 2026 * 12 + 6 GROUP BY 1), sp AS (SELECT channel, sum(spend) AS spend FROM cac WHERE spend IS NOT NULL AND (year(month) * 12 + month(month)) + 6 <= 2026 * 12 + 6 GROUP BY 1), j AS (SELECT sp.channel, CAST(coalesce(nu.new_users, 0) AS BIGINT) AS new_users, CAST(sp.spend AS DECIMAL(18, 2)) AS spend, CAST(coalesce(rv.revenue, 0) AS DECIMAL(18, 2)) AS revenue FROM sp LEFT JOIN nu USING (channel) LEFT JOIN rv USING (channel) WHERE sp.spend > 0)
SELECT channel, new_users, spend, revenue, CASE WHEN new_users > 0 THEN CAST(revenue AS DOUBLE) / new_users END AS ltv, CASE WHEN new_users > 0 THEN CAST(spend AS DOUBLE) / new_users END AS cac, CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) - 1 AS romi, CAST(row_number() OVER (ORDER BY CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) - 1 DESC, channel) AS INTEGER) AS rank, CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) - 1 < 0 AS loss_maker FROM j
