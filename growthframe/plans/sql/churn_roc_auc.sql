-- exact tie-aware AUC of the drop in class frequency: average ranks of churners (Mann-Whitney form)
WITH f AS (
    SELECT avg_class_frequency_total - avg_class_frequency_current_month AS score, churn FROM member_profiles
    WHERE avg_class_frequency_total - avg_class_frequency_current_month IS NOT NULL
), r AS (SELECT score, churn, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid FROM f),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn = 1) AS pos, sum(mid) FILTER (WHERE churn = 1) AS rsum FROM r)
SELECT CAST(n AS BIGINT) AS n, CAST(pos AS BIGINT) AS positives,
       CASE WHEN pos > 0 AND n - pos > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * (n - pos)) END AS auc
FROM a
