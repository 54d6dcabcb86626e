-- 50 bins of width 100 over [0, 5000), bin 0 below 0 and bin 51 at or above 5000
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
), bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(0, 52) t(b)), c AS (SELECT CASE WHEN amount < 0 THEN 0 WHEN amount >= 5000 THEN 51 ELSE CAST(floor(amount / 100) AS INTEGER) + 1 END AS bin, count(*) AS n FROM p GROUP BY 1)
SELECT bin, CAST(CASE WHEN bin > 0 THEN (bin - 1) * 100 END AS DOUBLE) AS lo, CAST(CASE WHEN bin <= 50 THEN bin * 100 END AS DOUBLE) AS hi, CAST(coalesce(n, 0) AS BIGINT) AS purchases, coalesce(n, 0) / sum(coalesce(n, 0)) OVER () AS share FROM bins LEFT JOIN c USING (bin)
