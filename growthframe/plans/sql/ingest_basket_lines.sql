-- deduplicated receipt lines priced from the price list
WITH l AS (
    SELECT b.receipt_id, b.line_no, b.store_id, b.card_id, b.item_code, b.quantity, b.bought_at, pl.unit_price,
           CAST(b.quantity * pl.unit_price AS DECIMAL(18, 2)) AS amount, pl.unit_price IS NOT NULL AS known_item,
           pl.category, pl.item_name
    FROM (SELECT DISTINCT receipt_id, line_no, store_id, card_id, upper(trim(item_code)) AS item_code, quantity, bought_at
          FROM basket_lines) b
    LEFT JOIN (SELECT upper(trim(item_code)) AS item_code, unit_price, category, item_name FROM price_list) pl USING (item_code)
), r AS (
    SELECT receipt_id, min(store_id) AS store_id, min(card_id) AS card_id, min(card_id) IS NOT NULL AS is_member,
           min(bought_at) AS bought_at, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
           count(DISTINCT item_code) AS distinct_items, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total,
           bool_or(NOT known_item) AS has_unknown
    FROM l GROUP BY 1
)
SELECT receipt_id, line_no, store_id, card_id, item_code, quantity, bought_at, unit_price, amount, known_item FROM l
