-- chi-square test of independence between store and card use over receipts, empty cells included
WITH r AS (
    SELECT receipt_id, min(store_id) AS store_id, min(card_id) IS NOT NULL AS is_member FROM basket_lines GROUP BY 1
), cells AS (
    SELECT s.store_id, m.is_member, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT store_id FROM r) s
    CROSS JOIN (SELECT DISTINCT is_member FROM r) m
    LEFT JOIN (SELECT store_id, is_member, count(*) AS n FROM r GROUP BY 1, 2) c USING (store_id, is_member)
), e AS (
    SELECT n, sum(n) OVER (PARTITION BY store_id) * sum(n) OVER (PARTITION BY is_member) / sum(n) OVER () AS expected
    FROM cells
), st AS (
    SELECT (SELECT count(DISTINCT store_id) FROM r) AS stores, (SELECT count(DISTINCT is_member) FROM r) AS cols,
           (SELECT count(*) FROM r) AS receipts, sum(pow(n - expected, 2) / expected) AS chi2
    FROM e
), g AS (
    -- upper tail of the chi-square distribution: the gamma(df / 2) density integrated over
    -- [chi2 / 2, chi2 / 2 + df + 60 sqrt(df) + 60] with Simpson's rule, in log space
    SELECT (stores - 1) * (cols - 1) / 2.0 AS s, chi2 / 2 AS lo,
           ((stores - 1) * (cols - 1) + 60 * sqrt((stores - 1) * (cols - 1)) + 60) / 200000.0 AS h
    FROM st WHERE (stores - 1) * (cols - 1) > 0
), pv AS (
    SELECT least(sum(CASE WHEN k = 0 OR k = 200000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                     * CASE WHEN lo + k * h > 0 THEN exp((s - 1) * ln(lo + k * h) - (lo + k * h) - lgamma(s)) ELSE 0 END)
                 * any_value(h) / 3, 1.0) AS p_value
    FROM g CROSS JOIN (SELECT range AS k FROM range(0, 200001))
)
SELECT CAST(stores AS BIGINT) AS stores, CAST(receipts AS BIGINT) AS receipts, chi2,
       CAST((stores - 1) * (cols - 1) AS BIGINT) AS df, (SELECT p_value FROM pv) AS p_value, sqrt(chi2 / receipts) AS cramers_v
FROM st
