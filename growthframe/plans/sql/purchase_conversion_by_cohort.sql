-- share of each channel and cohort buying within 7, 14 and 30 days of the first session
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
), fp AS (SELECT user_id, min(paid_at) AS first_purchase_at FROM p GROUP BY 1), j AS (SELECT ft.*, fp.first_purchase_at, greatest((epoch_us(fp.first_purchase_at) - epoch_us(ft.first_session_at)) / 1e6, 0) AS secs FROM ft LEFT JOIN fp USING (user_id))
SELECT channel, cohort_month, CAST(count(*) AS BIGINT) AS users, count(*) FILTER (WHERE first_purchase_at IS NOT NULL AND secs < 7 * 86400) / count(*) AS conv_7d, count(*) FILTER (WHERE first_purchase_at IS NOT NULL AND secs < 14 * 86400) / count(*) AS conv_14d, count(*) FILTER (WHERE first_purchase_at IS NOT NULL AND secs < 30 * 86400) / count(*) AS conv_30d FROM j GROUP BY 1, 2
