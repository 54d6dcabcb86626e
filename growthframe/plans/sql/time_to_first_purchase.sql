-- whole days from first session to first purchase per acquisition channel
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
), fp AS (SELECT user_id, min(paid_at) AS first_purchase_at FROM p GROUP BY 1), j AS (SELECT ft.channel, CAST(greatest(floor((epoch_us(fp.first_purchase_at) - epoch_us(ft.first_session_at)) / 86400000000.0), 0) AS DOUBLE) AS days FROM ft JOIN fp USING (user_id))
SELECT channel, CAST(count(*) AS BIGINT) AS buyers, quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS p75_days, avg(days) AS mean_days, count(*) FILTER (WHERE days = 0) / count(*) AS share_same_day FROM j GROUP BY 1
