-- monthly tips and the share mentioning each theme lemma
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
), months AS (SELECT CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS tips FROM c GROUP BY 1), themes AS (SELECT unnest(['сон', 'отдых', 'работа', 'спорт', 'стресс']) AS theme), hits AS (SELECT CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, lemma AS theme, count(DISTINCT tip_id) AS n FROM t WHERE lemma IN ('сон', 'отдых', 'работа', 'спорт', 'стресс') GROUP BY 1, 2)
SELECT m.month, th.theme, CAST(m.tips AS BIGINT) AS tips, CAST(coalesce(h.n, 0) AS BIGINT) AS tips_with_theme, coalesce(h.n, 0) / m.tips AS share FROM months m CROSS JOIN themes th LEFT JOIN hits h ON h.month = m.month AND h.theme = th.theme
