-- conversion and revenue-per-user tests on raw and outlier-filtered users, Holm over the four rows of an experiment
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
    SELECT asg.experiment, asg.user_id, asg.arm, count(o.payment_id) AS orders, coalesce(sum(o.amount), 0) AS revenue, max(o.amount) AS max_order
    FROM asg LEFT JOIN o USING (experiment, user_id) GROUP BY 1, 2, 3
), grid AS (
    SELECT range AS k FROM range(0, 40001)
), p99 AS (
    SELECT experiment, quantile_cont(CAST(amount AS DOUBLE), 0.99) AS p99 FROM o GROUP BY 1
), d AS (
    SELECT 'raw' AS data, pu.* FROM pu
    UNION ALL
    SELECT 'filtered', pu.* FROM pu LEFT JOIN p99 USING (experiment)
    WHERE pu.orders <= 2 AND (pu.max_order IS NULL OR CAST(pu.max_order AS DOUBLE) <= p99.p99)
), cs AS (
    SELECT experiment, data, count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
           count(*) FILTER (WHERE arm = 'control' AND orders > 0) AS bc, count(*) FILTER (WHERE arm = 'treatment' AND orders > 0) AS bt
    FROM d GROUP BY 1, 2
), cz AS (
    SELECT experiment, data, 'conversion' AS metric, CASE WHEN nc > 0 THEN bc / nc END AS control,
           CASE WHEN nt > 0 THEN bt / nt END AS treatment,
           CASE WHEN nc > 0 AND nt > 0 AND (bc + bt) > 0 AND (bc + bt) < (nc + nt)
                THEN (bt / nt - bc / nc) / sqrt(((bc + bt) / (nc + nt)) * (1 - (bc + bt) / (nc + nt)) * (1.0 / nc + 1.0 / nt)) END AS z
    FROM cs
), r AS (
    SELECT experiment, data, arm, CAST(revenue AS DOUBLE) AS v,
           rank() OVER (PARTITION BY experiment, data ORDER BY CAST(revenue AS DOUBLE))
           + (count(*) OVER (PARTITION BY experiment, data, CAST(revenue AS DOUBLE)) - 1) / 2.0 AS mid
    FROM d
), ties AS (
    SELECT experiment, data, sum(pow(t, 3) - t) AS tie_sum
    FROM (SELECT experiment, data, v, CAST(count(*) AS DOUBLE) AS t FROM r GROUP BY 1, 2, 3) GROUP BY 1, 2
), ms AS (
    SELECT experiment, data, CAST(count(*) FILTER (WHERE arm = 'control') AS DOUBLE) AS na,
           CAST(count(*) FILTER (WHERE arm = 'treatment') AS DOUBLE) AS nb, sum(mid) FILTER (WHERE arm = 'control') AS ra,
           avg(v) FILTER (WHERE arm = 'control') AS control, avg(v) FILTER (WHERE arm = 'treatment') AS treatment
    FROM r GROUP BY 1, 2
), mv AS (
    SELECT ms.*, coalesce(ra, 0) - na * (na + 1) / 2 AS u0,
           CASE WHEN na > 0 AND nb > 0 AND na + nb > 1
                THEN na * nb / 12 * (na + nb + 1 - tie_sum / ((na + nb) * (na + nb - 1))) END AS var
    FROM ms JOIN ties USING (experiment, data)
), mz AS (
    SELECT experiment, data, 'revenue_per_user' AS metric, control, treatment,
           CASE WHEN var > 0 THEN greatest(abs(u0 - na * nb / 2) - 0.5, 0) / sqrt(var) END AS z
    FROM mv
), rows_ AS (
    SELECT * FROM cz UNION ALL SELECT * FROM mz
), pv AS (
    SELECT experiment, data, metric, least(2 * sum(CASE WHEN k = 0 OR k = 40000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                 * exp(-0.5 * pow(abs(z) + k * 0.0003, 2))) * 0.0003 / 3 / sqrt(2 * pi()), 1.0) AS p_value
    FROM rows_ CROSS JOIN grid WHERE z IS NOT NULL GROUP BY 1, 2, 3
), j AS (
    SELECT rows_.*, pv.p_value FROM rows_ LEFT JOIN pv USING (experiment, data, metric)
), h AS (
    SELECT *, count(p_value) OVER (PARTITION BY experiment) AS m,
           row_number() OVER (PARTITION BY experiment ORDER BY p_value ASC NULLS LAST) AS i FROM j
), adj AS (
    SELECT *, CASE WHEN p_value IS NOT NULL THEN least(max(CASE WHEN p_value IS NOT NULL THEN (m - i + 1) * p_value END)
              OVER (PARTITION BY experiment ORDER BY p_value ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) END AS p_holm
    FROM h
)
SELECT experiment, data, metric, control, treatment, CASE WHEN control <> 0 THEN treatment / control - 1 END AS lift,
       p_value, p_holm,
       CASE WHEN p_holm < 0.05 THEN CASE WHEN treatment > control THEN 'treatment' ELSE 'control' END ELSE 'no difference' END AS decision
FROM adj
