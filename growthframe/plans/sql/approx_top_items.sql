-- items holding at least 1% of all positive units sold (exact sums meet every error bound)
WITH l AS (SELECT DISTINCT receipt_id, line_no, upper(trim(item_code)) AS item_code, quantity FROM basket_lines),
u AS (SELECT item_code, sum(quantity) AS units FROM l WHERE quantity > 0 GROUP BY 1)
SELECT item_code, CAST(units AS BIGINT) AS units_estimate FROM u WHERE units >= 0.01 * (SELECT sum(units) FROM u)
