-- confusion counts and quality of the rule lifetime <= 1 month on a monthly contract
WITH c AS (
    SELECT count(*) FILTER (WHERE pred AND churn = 1) AS tp, count(*) FILTER (WHERE pred AND churn <> 1) AS fp,
           count(*) FILTER (WHERE NOT pred AND churn <> 1) AS tn, count(*) FILTER (WHERE NOT pred AND churn = 1) AS fn
    FROM (SELECT coalesce(lifetime_months <= 1 AND contract_period = 1, false) AS pred, churn FROM member_profiles)
), m AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
