-- 50 most frequent non-stop lemmas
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
), ns AS (SELECT * FROM t WHERE NOT is_stop), cnt AS (SELECT lemma, count(*) AS occurrences, count(DISTINCT tip_id) AS tips FROM ns GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank, lemma, CAST(occurrences AS BIGINT) AS occurrences, CAST(tips AS BIGINT) AS tips, occurrences / (SELECT count(*) FROM ns) AS share FROM cnt ORDER BY occurrences DESC, lemma LIMIT 50
