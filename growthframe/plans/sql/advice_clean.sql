-- cleaned text of each tip: lower case, ё as е, runs of non-letters as one space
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
)
SELECT tip_id, source, posted_at, clean_text, CAST(CASE WHEN clean_text = '' THEN 0 ELSE len(string_split(clean_text, ' ')) END AS INTEGER) AS n_tokens FROM c
