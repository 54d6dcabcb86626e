-- spending of new card holders in the three months after the month of their card, each compared with every single peer
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), u AS (
    SELECT user_id, arg_min(lower(trim(channel)), (session_start, session_id)) AS channel,
           date_trunc('month', min(session_start) AT TIME ZONE 'UTC') AS cohort
    FROM s WHERE user_id IS NOT NULL GROUP BY 1
), p AS (
    SELECT DISTINCT ON (payment_id) user_id, amount, date_trunc('month', paid_at AT TIME ZONE 'UTC') AS month FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
), c AS (
    SELECT customer_id AS user_id, arg_min(lower(trim(tier)), (issued_at, card_id)) AS tier,
           date_trunc('month', min(issued_at) AT TIME ZONE 'UTC') AS m
    FROM loyalty_cards WHERE customer_id IS NOT NULL GROUP BY 1
), f AS (
    SELECT u.*, c.tier, c.m, b.first_buy FROM u LEFT JOIN c USING (user_id)
    LEFT JOIN (SELECT user_id, min(month) AS first_buy FROM p GROUP BY 1) b USING (user_id)
), ms AS (
    SELECT DISTINCT m FROM f WHERE m <= TIMESTAMP '2026-03-01'
), spend AS (
    SELECT p.user_id, ms.m, sum(amount) AS spent FROM p JOIN ms ON p.month > ms.m AND p.month <= ms.m + INTERVAL 3 MONTH GROUP BY 1, 2
), d AS (
    SELECT h.user_id, h.tier, CAST(any_value(coalesce(hs.spent, 0)) AS DOUBLE) AS spend,
           CASE WHEN count(q.user_id) > 0 THEN CAST(sum(coalesce(qs.spent, 0)) AS DOUBLE) / count(q.user_id) END AS peer
    FROM f h JOIN ms USING (m) LEFT JOIN spend hs ON hs.user_id = h.user_id AND hs.m = h.m
    LEFT JOIN f q ON q.channel = h.channel AND q.cohort = h.cohort AND (q.m IS NULL OR q.m > h.m + INTERVAL 3 MONTH)
         AND coalesce(q.first_buy < h.m, false) = coalesce(h.first_buy < h.m, false)
    LEFT JOIN spend qs ON qs.user_id = q.user_id AND qs.m = h.m AND q.user_id IS NOT NULL
    GROUP BY 1, 2
), st AS (
    SELECT CASE WHEN g = 1 THEN tier END AS tier, count(*) AS holders, count(peer) AS n, avg(spend) FILTER (WHERE peer IS NOT NULL) AS mean_spend,
           avg(peer) AS mean_peer_spend, avg(spend - peer) AS effect, stddev_samp(spend - peer) AS sd
    FROM d CROSS JOIN (VALUES (0), (1)) t(g) WHERE g = 0 OR tier IS NOT NULL GROUP BY g, 1
), ts AS (
    SELECT *, CASE WHEN n > 1 AND sd > 0 THEN effect / (sd / sqrt(n)) END AS t, n - 1.0::DOUBLE AS df FROM st
), bx AS (
    -- two-sided p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularised incomplete beta, by Simpson's rule
    SELECT coalesce(tier, '') AS k0, df / (df + t * t) AS x, df / 2 AS a, exp(lgamma(df / 2) + lgamma(0.5) - lgamma(df / 2 + 0.5)) AS beta
    FROM ts WHERE t IS NOT NULL
), pv AS (
    SELECT k0, least(CASE WHEN any_value(a) >= 1
                THEN sum(CASE WHEN k = 0 THEN 0 ELSE CASE WHEN k = 200000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                         * exp((a - 1) * ln(k * x / 200000) - 0.5 * ln(1 - k * x / 200000)) END)
                     * (any_value(x) / 200000) / 3 / any_value(beta)
                ELSE sum(CASE WHEN k = 0 OR k = 200000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                         * pow(1 - x * pow(k / 200000.0, 1 / a), -0.5))
                     / 200000 / 3 * pow(any_value(x), any_value(a)) / (any_value(a) * any_value(beta)) END, 1.0) AS p_value
    FROM bx CROSS JOIN (SELECT range AS k FROM range(0, 200001)) GROUP BY 1
)
SELECT tier, holders, n AS compared, mean_spend, mean_peer_spend, effect, t, pv.p_value FROM ts LEFT JOIN pv ON pv.k0 = coalesce(tier, '')
