-- average daily active users over each month's calendar days divided by that month's MAU
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
), dau AS (
    SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS n
    FROM app_sessions WHERE user_id IS NOT NULL GROUP BY 1
), avg_dau AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, avg(coalesce(n, 0)) AS avg_dau
    FROM days LEFT JOIN dau USING (day) GROUP BY 1
), mau AS (
    SELECT CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS month, count(DISTINCT user_id) AS mau
    FROM app_sessions WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT a.month, a.avg_dau, CAST(coalesce(m.mau, 0) AS BIGINT) AS mau,
       CASE WHEN coalesce(m.mau, 0) > 0 THEN a.avg_dau / m.mau END AS sticky
FROM avg_dau a LEFT JOIN mau m USING (month)
