-- 50 most frequent pairs of adjacent non-stop lemmas within a tip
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
), g AS (SELECT a.tip_id, a.lemma AS l1, b.lemma AS l2 FROM t a JOIN t b ON b.tip_id = a.tip_id AND b.pos = a.pos + 1 WHERE NOT a.is_stop AND NOT b.is_stop), cnt AS (SELECT l1, l2, count(*) AS occurrences, count(DISTINCT tip_id) AS tips FROM g GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, l1, l2) AS INTEGER) AS rank, l1 AS first, l2 AS second, CAST(occurrences AS BIGINT) AS occurrences, CAST(tips AS BIGINT) AS tips FROM cnt ORDER BY occurrences DESC, l1, l2 LIMIT 50
