-- five campaigns with the largest resolved spend per channel, with users acquired by each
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
), fp AS (SELECT user_id, min(paid_at) AS first_purchase_at FROM p GROUP BY 1), spend AS (SELECT lower(trim(channel)) AS channel, campaign_id, cost FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS k FROM ad_spend) WHERE k = 1 AND cost IS NOT NULL), sp AS (SELECT channel, campaign_id, CAST(sum(cost) AS DECIMAL(18, 2)) AS spend FROM spend GROUP BY 1, 2), acq AS (SELECT campaign_id, count(*) AS n FROM ft WHERE campaign_id IS NOT NULL GROUP BY 1), r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY spend DESC, campaign_id) AS rk FROM sp)
SELECT channel, CAST(rk AS INTEGER) AS rank, campaign_id, spend, CAST(coalesce(acq.n, 0) AS BIGINT) AS acquired_users, CASE WHEN coalesce(acq.n, 0) > 0 THEN CAST(spend AS DOUBLE) / acq.n END AS cost_per_user FROM r LEFT JOIN acq USING (campaign_id) WHERE rk <= 5
