-- Welch t-test of attributed order values, treatment minus control, per experiment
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
), bgrid AS (
    SELECT range AS k FROM range(0, 200001)
), st AS (
    SELECT experiment,
           count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
           avg(CAST(amount AS DOUBLE)) FILTER (WHERE arm = 'control') AS mc,
           avg(CAST(amount AS DOUBLE)) FILTER (WHERE arm = 'treatment') AS mt,
           var_samp(CAST(amount AS DOUBLE)) FILTER (WHERE arm = 'control') AS vc,
           var_samp(CAST(amount AS DOUBLE)) FILTER (WHERE arm = 'treatment') AS vt
    FROM o GROUP BY 1
), ts AS (
    SELECT *, CASE WHEN nc >= 2 AND nt >= 2 AND (vc > 0 OR vt > 0) THEN (mt - mc) / sqrt(vt / nt + vc / nc) END AS t,
           CASE WHEN nc >= 2 AND nt >= 2 AND (vc > 0 OR vt > 0)
                THEN pow(vt / nt + vc / nc, 2) / (pow(vt / nt, 2) / (nt - 1) + pow(vc / nc, 2) / (nc - 1)) END AS df
    FROM st
), bx AS (
    -- two-sided p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularised incomplete beta; for df >= 2 the
    -- integrand is smooth as it stands, below that s = x u^(1/a) removes the singularity at 0
    SELECT experiment, df / (df + t * t) AS x, df / 2 AS a, exp(lgamma(df / 2) + lgamma(0.5) - lgamma(df / 2 + 0.5)) AS beta
    FROM ts WHERE t IS NOT NULL
), pv AS (
    SELECT experiment,
           least(CASE WHEN any_value(a) >= 1
                THEN sum(CASE WHEN k = 0 THEN 0 ELSE CASE WHEN k = 200000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                         * exp((a - 1) * ln(k * x / 200000) - 0.5 * ln(1 - k * x / 200000)) END)
                     * (any_value(x) / 200000) / 3 / any_value(beta)
                ELSE sum(CASE WHEN k = 0 OR k = 200000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                         * pow(1 - x * pow(k / 200000.0, 1 / a), -0.5))
                     / 200000 / 3 * pow(any_value(x), any_value(a)) / (any_value(a) * any_value(beta)) END, 1.0) AS p_value
    FROM bx CROSS JOIN bgrid GROUP BY 1
)
SELECT experiment, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_treatment, mc AS mean_control,
       mt AS mean_treatment, t, df, pv.p_value
FROM ts LEFT JOIN pv USING (experiment)
