-- ten chains with most venues, with average seats and bill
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
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name_key) AS INTEGER) AS rank, name_key, CAST(count(*) AS BIGINT) AS venues, avg(seats) AS avg_seats, avg(avg_bill) AS avg_bill, CAST(count(DISTINCT venue_type) AS BIGINT) AS types FROM cat WHERE is_chain GROUP BY name_key ORDER BY count(*) DESC, name_key LIMIT 10
