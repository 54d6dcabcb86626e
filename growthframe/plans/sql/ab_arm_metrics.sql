-- users, buyers, conversion, orders, revenue and averages per experiment and arm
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
)
SELECT experiment, arm, CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS buyers, count(*) FILTER (WHERE orders > 0) / count(*) AS conversion, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_user, CASE WHEN sum(orders) > 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(orders) END AS avg_order FROM pu GROUP BY 1, 2
