-- bigrams seen at least 20 times ranked by pointwise mutual information
WITH tips AS (
    SELECT DISTINCT tip_id, source, posted_at, text FROM advice_texts WHERE text IS NOT NULL
), c AS (
    SELECT tip_id, source, posted_at,
           trim(regexp_replace(translate(lower(text), 'ё', 'е'), '[^\p{L}]+', ' ', 'g')) AS clean_text
    FROM tips
), w AS (
    SELECT tip_id, source, posted_at, string_split(clean_text, ' ') AS words FROM c WHERE clean_text <> ''
), tok AS (
    SELECT tip_id, source, posted_at, CAST(i - 1 AS INTEGER) AS pos, words[i] AS token
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS i FROM w)
), t AS (
    SELECT tok.*, coalesce(d.lemma, tok.token) AS lemma, coalesce(d.is_stop, false) AS is_stop
    FROM tok LEFT JOIN lemma_dict d ON d.form = tok.token
), g AS (SELECT a.lemma AS l1, b.lemma AS l2 FROM t a JOIN t b ON b.tip_id = a.tip_id AND b.pos = a.pos + 1 WHERE NOT a.is_stop AND NOT b.is_stop), cnt AS (SELECT l1, l2, count(*) AS c FROM g GROUP BY 1, 2), n AS (SELECT sum(c) AS n FROM cnt), cx AS (SELECT l1, sum(c) AS cx FROM cnt GROUP BY 1), cy AS (SELECT l2, sum(c) AS cy FROM cnt GROUP BY 1), s AS (SELECT l1, l2, c, log2(c * n.n / (cx.cx * cy.cy)) AS pmi FROM cnt JOIN cx USING (l1) JOIN cy USING (l2) CROSS JOIN n WHERE c >= 20)
SELECT CAST(row_number() OVER (ORDER BY pmi DESC, l1, l2) AS INTEGER) AS rank, l1 AS first, l2 AS second, CAST(c AS BIGINT) AS occurrences, pmi FROM s ORDER BY pmi DESC, l1, l2 LIMIT 50
