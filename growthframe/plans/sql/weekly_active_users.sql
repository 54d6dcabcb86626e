-- WAU per Monday-based UTC week from the week of 2025-01-01 to the week of 2026-06-30
WITH weeks AS (
    SELECT CAST(w AS DATE) AS week_start FROM range(TIMESTAMP '2024-12-30', TIMESTAMP '2026-07-01', INTERVAL 7 DAY) t(w)
), act AS (
    SELECT CAST(date_trunc('week', CAST(session_start AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
           count(DISTINCT user_id) AS wau
    FROM app_sessions WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT weeks.week_start, CAST(coalesce(act.wau, 0) AS BIGINT) AS wau
FROM weeks LEFT JOIN act USING (week_start)
