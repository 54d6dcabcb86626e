-- average bill of chain against independent venues per type: medians, Mann-Whitney U of chain bills, Holm
WITH pg AS (
    SELECT page_id, url, fetched_at, http_status, html,
           regexp_replace(regexp_replace(regexp_replace(html,
               '(?is)<script\b.*?(?:</script\s*>|\z)', ' ', 'g'),
               '(?is)<style\b.*?(?:</style\s*>|\z)', ' ', 'g'),
               '(?s)<!--.*?(?:-->|\z)', ' ', 'g') AS body
    FROM venue_pages
), bl AS (
    SELECT page_id, url, fetched_at,
           regexp_extract_all(body, '(?is)<div\s[^>]*class\s*=\s*["'']?venue["'']?[^>]*>.*?</div\s*>', 0) AS blocks
    FROM pg WHERE http_status = 200 AND html IS NOT NULL
), b AS (
    SELECT page_id, url, fetched_at, CAST(i AS INTEGER) AS position, blocks[i] AS block
    FROM (SELECT *, unnest(generate_series(1, len(blocks))) AS i FROM bl WHERE len(blocks) > 0)
), f AS (
    SELECT page_id, url, fetched_at, position,
           TRY_CAST(regexp_extract_all(block, 'data-id\s*=\s*["'']?(\d+)', 1)[1] AS BIGINT) AS venue_id,
           regexp_extract_all(block, '(?is)<h3\b[^>]*class\s*=\s*["'']?name["'']?[^>]*>(.*?)</h3\s*>', 1)[1] AS name_raw,
           regexp_extract_all(block, '(?is)<span\b[^>]*class\s*=\s*["'']?type["'']?[^>]*>(.*?)</span\s*>', 1)[1] AS type_raw,
           regexp_extract_all(block, '(?is)<span\b[^>]*class\s*=\s*["'']?addr["'']?[^>]*>(.*?)</span\s*>', 1)[1] AS addr_raw,
           regexp_extract_all(block, '(?is)<span\b[^>]*class\s*=\s*["'']?seats["'']?[^>]*>(.*?)</span\s*>', 1)[1] AS seats_raw,
           regexp_extract_all(block, '(?is)<span\b[^>]*class\s*=\s*["'']?chain["'']?[^>]*>(.*?)</span\s*>', 1)[1] AS chain_raw,
           regexp_extract_all(block, '(?is)<span\b[^>]*class\s*=\s*["'']?bill["'']?[^>]*>(.*?)</span\s*>', 1)[1] AS bill_raw
    FROM b
), l AS (
    SELECT page_id, url, fetched_at, position, venue_id,
           trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(name_raw, '<[^>]*>', '', 'g'), '(?i)&lt;', '<', 'g'), '(?i)&gt;', '>', 'g'), '(?i)&quot;', '"', 'g'), '&#39;|&apos;', '''', 'g'), '&nbsp;', ' ', 'g'), '(?i)&amp;', '&', 'g')) AS name,
           trim(regexp_replace(regexp_replace(type_raw, '<[^>]*>', '', 'g'), '(?i)&amp;', '&', 'g')) AS venue_type,
           trim(regexp_replace(regexp_replace(addr_raw, '<[^>]*>', '', 'g'), '(?i)&amp;', '&', 'g')) AS address,
           CASE WHEN seats_raw IS NOT NULL THEN TRY_CAST(regexp_extract_all(trim(regexp_replace(seats_raw, '<[^>]*>', '', 'g')), '(\d+)\s*мест', 1)[1] AS INTEGER) END AS seats,
           coalesce(trim(regexp_replace(chain_raw, '<[^>]*>', '', 'g')) = 'сеть', false) AS is_chain,
           TRY_CAST(regexp_extract_all(trim(regexp_replace(bill_raw, '<[^>]*>', '', 'g')), '(\d+)', 1)[1] AS INTEGER) AS avg_bill
    FROM f
), c AS (
    SELECT venue_id,
           arg_max(name, (fetched_at, page_id, -position)) AS name0,
           arg_max(venue_type, (fetched_at, page_id, -position)) AS venue_type,
           arg_max(address, (fetched_at, page_id, -position)) AS address,
           arg_max(seats, (fetched_at, page_id, -position)) FILTER (WHERE seats IS NOT NULL) AS seats,
           arg_max(is_chain, (fetched_at, page_id, -position)) AS is_chain,
           arg_max(avg_bill, (fetched_at, page_id, -position)) AS avg_bill,
           count(*) AS listings, max(fetched_at) AS last_seen_at
    FROM l GROUP BY 1
), cat AS (
    SELECT venue_id, trim(regexp_replace(name0, '\s+', ' ', 'g')) AS name, lower(trim(regexp_replace(name0, '\s+', ' ', 'g'))) AS name_key,
           venue_type, address, seats, is_chain, avg_bill, CAST(listings AS BIGINT) AS listings, last_seen_at
    FROM c
), grid AS (
    SELECT range AS k FROM range(0, 40001)
), v AS (
    SELECT venue_type, is_chain, CAST(avg_bill AS DOUBLE) AS b FROM cat
), med AS (
    SELECT venue_type, CAST(count(*) FILTER (WHERE is_chain) AS BIGINT) AS n_chain,
           CAST(count(*) FILTER (WHERE NOT is_chain) AS BIGINT) AS n_independent,
           quantile_cont(b, 0.5) FILTER (WHERE is_chain) AS median_bill_chain,
           quantile_cont(b, 0.5) FILTER (WHERE NOT is_chain) AS median_bill_independent
    FROM v GROUP BY 1
), r AS (
    SELECT venue_type, is_chain, b, rank() OVER (PARTITION BY venue_type ORDER BY b)
           + (count(*) OVER (PARTITION BY venue_type, b) - 1) / 2.0 AS mid
    FROM v WHERE b IS NOT NULL
), ties AS (
    SELECT venue_type, sum(pow(t, 3) - t) AS tie_sum
    FROM (SELECT venue_type, b, CAST(count(*) AS DOUBLE) AS t FROM r GROUP BY 1, 2) GROUP BY 1
), st AS (
    SELECT venue_type, CAST(count(*) FILTER (WHERE is_chain) AS DOUBLE) AS na,
           CAST(count(*) FILTER (WHERE NOT is_chain) AS DOUBLE) AS nb, sum(mid) FILTER (WHERE is_chain) AS ra
    FROM r GROUP BY 1
), zs AS (
    SELECT st.*, coalesce(ra, 0) - na * (na + 1) / 2 AS u0,
           CASE WHEN na > 0 AND nb > 0 AND na + nb > 1
                THEN na * nb / 12 * (na + nb + 1 - tie_sum / ((na + nb) * (na + nb - 1))) END AS var
    FROM st JOIN ties USING (venue_type)
), z2 AS (
    SELECT venue_type, CASE WHEN var > 0 THEN u0 END AS u,
           CASE WHEN var > 0 THEN greatest(abs(u0 - na * nb / 2) - 0.5, 0) / sqrt(var) END AS z
    FROM zs
), pv AS (
    SELECT venue_type, least(2 * sum(CASE WHEN k = 0 OR k = 40000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                     * exp(-0.5 * pow(abs(z) + k * 0.0003, 2))) * 0.0003 / 3 / sqrt(2 * pi()), 1.0) AS p_value
    FROM z2 CROSS JOIN grid WHERE z IS NOT NULL GROUP BY 1
), j AS (
    SELECT med.*, z2.u, z2.z, pv.p_value FROM med LEFT JOIN z2 USING (venue_type) LEFT JOIN pv USING (venue_type)
), h AS (
    SELECT *, count(p_value) OVER () AS m, row_number() OVER (ORDER BY p_value ASC NULLS LAST) AS i FROM j
)
SELECT venue_type, n_chain, n_independent, median_bill_chain, median_bill_independent, u, z, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(max(CASE WHEN p_value IS NOT NULL THEN (m - i + 1) * p_value END)
            OVER (ORDER BY p_value ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) END AS p_holm
FROM h
