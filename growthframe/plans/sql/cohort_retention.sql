-- share of each monthly acquisition cohort with a session at each month of age before 2026-07-01
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), ft AS (
    SELECT user_id, CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS cohort_month
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS rn
          FROM s WHERE user_id IS NOT NULL) WHERE rn = 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size,
           (2026 * 12 + 6) - (year(cohort_month) * 12 + month(cohort_month)) AS last_age
    FROM ft GROUP BY 1
), grid AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(0, last_age)) AS age FROM sizes WHERE last_age >= 0
), act AS (
    SELECT DISTINCT CAST(date_trunc('month', session_start AT TIME ZONE 'UTC') AS DATE) AS month, user_id
    FROM app_sessions WHERE user_id IS NOT NULL AND session_start < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), active AS (
    SELECT ft.cohort_month, (year(month) * 12 + month(month)) - (year(ft.cohort_month) * 12 + month(ft.cohort_month)) AS age,
           count(*) AS active_users
    FROM act JOIN ft USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.age AS INTEGER) AS age, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       coalesce(a.active_users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.age = g.age
