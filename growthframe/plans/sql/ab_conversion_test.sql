-- pooled two-sided z-test of conversion, treatment against control, per experiment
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
), st AS (
    SELECT experiment, count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
           count(*) FILTER (WHERE arm = 'control' AND orders > 0) AS bc, count(*) FILTER (WHERE arm = 'treatment' AND orders > 0) AS bt
    FROM pu GROUP BY 1
), zs AS (
    SELECT experiment, CASE WHEN nc > 0 THEN bc / nc END AS conv_control, CASE WHEN nt > 0 THEN bt / nt END AS conv_treatment,
           CASE WHEN nc > 0 AND nt > 0 AND (bc + bt) > 0 AND (bc + bt) < (nc + nt)
                THEN (bt / nt - bc / nc) / sqrt(((bc + bt) / (nc + nt)) * (1 - (bc + bt) / (nc + nt)) * (1.0 / nc + 1.0 / nt)) END AS z
    FROM st
), pv AS (
    -- two-sided normal p: 2 x the upper tail from |z|, by Simpson's rule on [|z|, |z| + 12]
    SELECT experiment, least(2 * sum(CASE WHEN k = 0 OR k = 40000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                 * exp(-0.5 * pow(abs(z) + k * 0.0003, 2))) * 0.0003 / 3 / sqrt(2 * pi()), 1.0) AS p_value
    FROM zs CROSS JOIN grid WHERE z IS NOT NULL GROUP BY experiment
)
SELECT experiment, conv_control, conv_treatment, conv_treatment - conv_control AS diff, z, pv.p_value,
       pv.p_value < 0.05 AS significant
FROM zs LEFT JOIN pv USING (experiment)
