-- visits: a user's sessions merged while each starts at most 30 minutes after the largest end so far
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), v AS (SELECT user_id, session_id, page_views, session_start, coalesce(session_end, session_start) AS e FROM s WHERE user_id IS NOT NULL AND (session_end IS NULL OR session_end >= session_start)), m AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY session_start, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM v), f AS (SELECT *, CASE WHEN prev_max IS NULL OR session_start > prev_max + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nv FROM m), g AS (SELECT *, sum(nv) OVER (PARTITION BY user_id ORDER BY session_start, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM f)
SELECT user_id, min(session_start) AS visit_start, max(e) AS visit_end, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(page_views) AS BIGINT) AS page_views FROM g GROUP BY user_id, visit_no
