-- cumulative arm metrics per UTC day of each experiment with treatment lift over control
WITH e AS (
    SELECT *, lower(trim(arm)) AS a, lower(trim(context.platform)) AS plat FROM exposures
), ua AS (
    SELECT experiment, user_id, count(DISTINCT a) AS n_arms, min(a) AS arm, min(exposed_at) AS first_exposed_at,
           max(exposed_at) AS last_exposed_at, count(DISTINCT exposure_id) AS exposures,
           arg_min(plat, (exposed_at, exposure_id)) FILTER (WHERE plat IS NOT NULL) AS platform
    FROM e GROUP BY 1, 2
), asg AS (SELECT * FROM ua WHERE n_arms = 1
), p AS (
    SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
), o AS (
    SELECT asg.experiment, asg.user_id, asg.arm, p.payment_id, p.paid_at, p.amount
    FROM asg JOIN p ON p.user_id = asg.user_id
    WHERE p.paid_at >= asg.first_exposed_at AND p.paid_at < asg.first_exposed_at + INTERVAL 14 DAY
), pu AS (
    SELECT asg.experiment, asg.user_id, asg.arm, count(o.payment_id) AS orders, coalesce(sum(o.amount), 0) AS revenue
    FROM asg LEFT JOIN o USING (experiment, user_id) GROUP BY 1, 2, 3
), span AS (SELECT experiment, min(first_exposed_at) AS s, greatest(max(last_exposed_at), coalesce((SELECT max(paid_at) FROM o WHERE o.experiment = asg.experiment), max(last_exposed_at))) AS e FROM asg GROUP BY 1), days AS (SELECT experiment, CAST(unnest(generate_series(CAST(s AT TIME ZONE 'UTC' AS DATE), CAST(e AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM span), grid AS (SELECT experiment, arm, day FROM days CROSS JOIN (SELECT unnest(['control', 'treatment']) AS arm)), nu AS (SELECT experiment, arm, CAST(first_exposed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS u FROM asg GROUP BY 1, 2, 3), fb AS (SELECT experiment, arm, CAST(min(paid_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM o GROUP BY experiment, user_id, arm), nb AS (SELECT experiment, arm, day, count(*) AS b FROM fb GROUP BY 1, 2, 3), od AS (SELECT experiment, arm, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(amount) AS r FROM o GROUP BY 1, 2, 3), cum AS (SELECT g.experiment, g.arm, g.day, CAST(sum(coalesce(nu.u, 0)) OVER w AS BIGINT) AS users, CAST(sum(coalesce(nb.b, 0)) OVER w AS BIGINT) AS buyers, CAST(sum(coalesce(od.n, 0)) OVER w AS BIGINT) AS orders, CAST(coalesce(sum(od.r) OVER w, 0) AS DECIMAL(18, 2)) AS revenue FROM grid g LEFT JOIN nu USING (experiment, arm, day) LEFT JOIN nb USING (experiment, arm, day) LEFT JOIN od USING (experiment, arm, day) WINDOW w AS (PARTITION BY g.experiment, g.arm ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), m AS (SELECT *, CASE WHEN users > 0 THEN buyers / users END AS conversion, CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / orders END AS avg_order FROM cum), l AS (SELECT c.experiment, c.day, CASE WHEN c.conversion <> 0 THEN t.conversion / c.conversion - 1 END AS lift_conversion, CASE WHEN c.avg_order <> 0 THEN t.avg_order / c.avg_order - 1 END AS lift_avg_order FROM m c JOIN m t ON t.experiment = c.experiment AND t.day = c.day AND t.arm = 'treatment' WHERE c.arm = 'control')
SELECT m.experiment, m.arm, m.day, users, buyers, orders, revenue, conversion, avg_order, lift_conversion, lift_avg_order FROM m LEFT JOIN l USING (experiment, day)
