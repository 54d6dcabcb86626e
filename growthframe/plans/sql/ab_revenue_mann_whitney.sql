-- Mann-Whitney test of 14-day revenue per user (non-buyers 0), control as group a, per experiment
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
), grid AS (
    SELECT range AS k FROM range(0, 40001)
), r AS (
    SELECT experiment, arm, CAST(revenue AS DOUBLE) AS v,
           rank() OVER (PARTITION BY experiment ORDER BY CAST(revenue AS DOUBLE))
           + (count(*) OVER (PARTITION BY experiment, CAST(revenue AS DOUBLE)) - 1) / 2.0 AS mid
    FROM pu WHERE arm IN ('control', 'treatment')
), ties AS (
    SELECT experiment, sum(pow(t, 3) - t) AS tie_sum
    FROM (SELECT experiment, v, CAST(count(*) AS DOUBLE) AS t FROM r GROUP BY 1, 2) GROUP BY 1
), st AS (
    SELECT experiment, CAST(count(*) FILTER (WHERE arm = 'control') AS DOUBLE) AS na,
           CAST(count(*) FILTER (WHERE arm = 'treatment') AS DOUBLE) AS nb,
           sum(mid) FILTER (WHERE arm = 'control') AS ra,
           avg(v) FILTER (WHERE arm = 'control') AS mean_a, avg(v) FILTER (WHERE arm = 'treatment') AS mean_b
    FROM r GROUP BY 1
), zs AS (
    SELECT st.*, ra - na * (na + 1) / 2 AS u0,
           CASE WHEN na > 0 AND nb > 0 AND na + nb > 1
                THEN na * nb / 12 * (na + nb + 1 - tie_sum / ((na + nb) * (na + nb - 1))) END AS var
    FROM st JOIN ties USING (experiment)
), z2 AS (
    SELECT *, CASE WHEN var > 0 THEN u0 END AS u,
           CASE WHEN var > 0 THEN greatest(abs(u0 - na * nb / 2) - 0.5, 0) / sqrt(var) END AS z
    FROM zs
), pv AS (
    SELECT experiment, least(2 * sum(CASE WHEN k = 0 OR k = 40000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                     * exp(-0.5 * pow(abs(z) + k * 0.0003, 2))) * 0.0003 / 3 / sqrt(2 * pi()), 1.0) AS p_value
    FROM z2 CROSS JOIN grid WHERE z IS NOT NULL GROUP BY 1
)
SELECT experiment, CAST(na AS BIGINT) AS n_control, CAST(nb AS BIGINT) AS n_treatment, u, z, pv.p_value,
       CASE WHEN mean_a <> 0 THEN mean_b / mean_a - 1 END AS rel_diff
FROM z2 LEFT JOIN pv USING (experiment)
