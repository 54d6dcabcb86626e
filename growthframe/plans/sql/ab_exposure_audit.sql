-- users per arm, users in both arms and a sample-ratio-mismatch chi-square per experiment
WITH ua AS (
    SELECT experiment, user_id, count(DISTINCT lower(trim(arm))) AS n_arms, min(lower(trim(arm))) AS arm
    FROM exposures GROUP BY 1, 2
), st AS (
    SELECT experiment, count(*) FILTER (WHERE n_arms = 1 AND arm = 'control') AS c,
           count(*) FILTER (WHERE n_arms = 1 AND arm = 'treatment') AS t, count(*) FILTER (WHERE n_arms > 1) AS b,
           count(*) AS total
    FROM ua GROUP BY 1
), zs AS (
    SELECT *, CASE WHEN c + t > 0 THEN (pow(c - (c + t) / 2, 2) + pow(t - (c + t) / 2, 2)) / ((c + t) / 2) END AS chi2,
           CASE WHEN c + t > 0 THEN sqrt((pow(c - (c + t) / 2, 2) + pow(t - (c + t) / 2, 2)) / ((c + t) / 2)) END AS z
    FROM st
), grid AS (
    SELECT range AS k FROM range(0, 40001)
), pv AS (
    -- two-sided normal p: 2 x the upper tail from |z|, by Simpson's rule on [|z|, |z| + 12]
    SELECT experiment, least(2 * sum(CASE WHEN k = 0 OR k = 40000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                 * exp(-0.5 * pow(abs(z) + k * 0.0003, 2))) * 0.0003 / 3 / sqrt(2 * pi()), 1.0) AS p_value
    FROM zs CROSS JOIN grid WHERE z IS NOT NULL GROUP BY experiment
)
-- with one degree of freedom the chi-square upper tail equals the two-sided normal tail of sqrt(chi2)
SELECT experiment, CAST(c AS BIGINT) AS users_control, CAST(t AS BIGINT) AS users_treatment, CAST(b AS BIGINT) AS users_both,
       b / total AS share_both, chi2 AS srm_chi2, pv.p_value AS srm_p, pv.p_value < 0.001 AS srm_flag
FROM zs LEFT JOIN pv USING (experiment)
