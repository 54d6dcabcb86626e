-- DAU: distinct known users with a session starting on each UTC day of the span, zero-filled
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
), act AS (
    SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS dau
    FROM app_sessions WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT days.day, CAST(coalesce(act.dau, 0) AS BIGINT) AS dau
FROM days LEFT JOIN act USING (day)
