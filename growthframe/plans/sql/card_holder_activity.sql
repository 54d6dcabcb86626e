-- per loyalty card: receipts, spend, active months and whole days since the last purchase at 2026-07-01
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
), pc AS (SELECT card_id, count(*) AS receipts, sum(total) AS spend, count(DISTINCT date_trunc('month', bought_at AT TIME ZONE 'UTC')) AS active_months, max(bought_at) AS last_purchase_at FROM r WHERE is_member GROUP BY 1)
SELECT c.card_id, c.customer_id, lower(trim(c.tier)) AS tier, c.closed_at IS NULL AS is_open, CAST(coalesce(pc.receipts, 0) AS BIGINT) AS receipts, CAST(coalesce(pc.spend, 0) AS DECIMAL(18, 2)) AS spend, CAST(coalesce(pc.active_months, 0) AS BIGINT) AS active_months, pc.last_purchase_at, CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(pc.last_purchase_at)) / 86400000000.0) AS INTEGER) AS days_since_last FROM loyalty_cards c LEFT JOIN pc USING (card_id)
