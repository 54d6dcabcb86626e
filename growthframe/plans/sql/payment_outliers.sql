-- purchases above the 99th percentile of all purchases, or by users with more than 5 purchases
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
), t AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.99) AS p99 FROM p), u AS (SELECT user_id, count(*) AS n FROM p GROUP BY 1)
SELECT payment_id, user_id, amount, t.p99, CAST(amount AS DOUBLE) > t.p99 AS big_amount, u.n > 5 AS frequent_buyer FROM p JOIN u USING (user_id) CROSS JOIN t WHERE CAST(amount AS DOUBLE) > t.p99 OR u.n > 5
