-- every customer's items joined with all items close to them, scored and ranked
WITH i AS (
    SELECT DISTINCT ON (upper(trim(item_code))) upper(trim(item_code)) AS item, item_name, category FROM price_list
), h AS (
    SELECT DISTINCT c.customer_id, i.item
    FROM (SELECT DISTINCT ON (receipt_id, line_no) * FROM basket_lines) l JOIN loyalty_cards c USING (card_id)
    JOIN i ON i.item = upper(trim(l.item_code, E' \t\n\r')) WHERE l.quantity > 0 AND c.customer_id IS NOT NULL
), n AS (
    SELECT item, count(*)::DOUBLE AS n FROM h GROUP BY 1
), close AS (
    SELECT a.item AS a, b.item AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS c
    FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.item <> b.item JOIN n x ON x.item = a.item JOIN n y ON y.item = b.item
    GROUP BY 1, 2 HAVING count(*) >= 3
), scored AS (
    SELECT h.customer_id, close.b AS item, round(sum(c), 9) AS score FROM h JOIN close ON close.a = h.item
    ANTI JOIN h g ON g.customer_id = h.customer_id AND g.item = close.b GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rank FROM scored WHERE score > 0
)
SELECT customer_id, rank::INTEGER AS rank, item AS item_code, item_name, category, score FROM ranked JOIN i USING (item) WHERE rank <= 5
