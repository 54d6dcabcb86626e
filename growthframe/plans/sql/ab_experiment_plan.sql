-- entrants of the 90 days before the last full attribution window, and the sample size formula for two proportions
WITH s AS (
    SELECT session_id, arg_max(user_id, ingested_at) AS user_id, arg_max(lower(trim(device)), ingested_at) AS device,
           arg_max(session_start, ingested_at) AS session_start
    FROM app_sessions WHERE user_id IS NOT NULL GROUP BY session_id
), e AS (
    SELECT user_id, min(session_start) AS entered, arg_min(device, (session_start, session_id)) AS device
    FROM s WHERE session_start >= TIMESTAMPTZ '2026-03-19 00:00:00+00' AND session_start < TIMESTAMPTZ '2026-06-17 00:00:00+00' GROUP BY user_id
), u AS (
    SELECT e.*, EXISTS (SELECT 1 FROM payments p WHERE p.user_id = e.user_id AND lower(trim(p.status)) = 'succeeded' AND p.amount IS NOT NULL
                        AND p.paid_at >= e.entered AND p.paid_at < e.entered + INTERVAL 14 DAY) AS bought
    FROM e
), a AS (
    SELECT device, entered, bought FROM u UNION ALL SELECT NULL, entered, bought FROM u
), c AS (
    SELECT device, count(*) AS entrants, count(*) FILTER (bought) / count(*)::DOUBLE AS p FROM a GROUP BY device
), n AS (
    SELECT device, lift_pct, entrants, p, p * (1 + lift_pct / 100.0::DOUBLE) AS q FROM c, (VALUES (5), (10), (20)) l(lift_pct)
), z AS (
    SELECT *, CASE WHEN p > 0 AND q < 1 THEN ceil(power(1.959964::DOUBLE + 0.841621, 2) * (p * (1 - p) + q * (1 - q)) / ((q - p) * (q - p)))::BIGINT END AS users_per_arm
    FROM n
)
SELECT device, lift_pct, entrants, p AS conversion, users_per_arm,
       (SELECT min(d)::INTEGER FROM range(1, 91) r(d) WHERE (
           SELECT count(*) FROM a WHERE a.device IS NOT DISTINCT FROM z.device
           AND a.entered < TIMESTAMPTZ '2026-03-19 00:00:00+00' + d * INTERVAL 1 DAY) >= 2 * users_per_arm) AS days
FROM z
