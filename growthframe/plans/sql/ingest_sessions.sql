-- latest row per session, labels normalised, duration; sessions ending before they start left out
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
)
SELECT session_id, user_id, lower(trim(device)) AS device, region, lower(trim(channel)) AS channel, campaign_id, session_start, session_end, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_s, page_views, ingested_at, CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS session_month FROM s WHERE session_end IS NULL OR session_end >= session_start
