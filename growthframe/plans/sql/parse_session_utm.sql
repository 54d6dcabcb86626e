-- UTM fields of each resolved session with a payload; malformed payloads flagged with NULL fields
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), u AS (
    SELECT session_id, utm,
           CASE WHEN json_valid(utm) THEN json_type(CAST(utm AS JSON)) = 'OBJECT' ELSE false END AS ok
    FROM s WHERE utm IS NOT NULL
)
SELECT session_id,
       CASE WHEN ok THEN json_extract_string(CAST(utm AS JSON), '$.utm_source') END AS utm_source,
       CASE WHEN ok THEN json_extract_string(CAST(utm AS JSON), '$.utm_medium') END AS utm_medium,
       CASE WHEN ok THEN json_extract_string(CAST(utm AS JSON), '$.utm_campaign') END AS utm_campaign,
       NOT ok AS is_malformed
FROM u
