-- revenue per acquisition channel (rows) and UTC month 2025-01..2026-06 (columns), 0 when none
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), ft AS (
    SELECT user_id, lower(trim(channel)) AS channel
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS k
          FROM s WHERE user_id IS NOT NULL) WHERE k = 1
), p AS (
    SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments
    WHERE lower(trim(status)) = 'succeeded' AND amount IS NOT NULL
      AND paid_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND paid_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), j AS (
    SELECT coalesce(ft.channel, 'unknown') AS channel, CAST(date_trunc('month', p.paid_at AT TIME ZONE 'UTC') AS DATE) AS m, p.amount
    FROM p LEFT JOIN ft USING (user_id)
)
SELECT channel,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-01-01'), 0) AS DECIMAL(18, 2)) AS m_2025_01,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-02-01'), 0) AS DECIMAL(18, 2)) AS m_2025_02,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-03-01'), 0) AS DECIMAL(18, 2)) AS m_2025_03,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-04-01'), 0) AS DECIMAL(18, 2)) AS m_2025_04,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-05-01'), 0) AS DECIMAL(18, 2)) AS m_2025_05,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-06-01'), 0) AS DECIMAL(18, 2)) AS m_2025_06,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-07-01'), 0) AS DECIMAL(18, 2)) AS m_2025_07,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-08-01'), 0) AS DECIMAL(18, 2)) AS m_2025_08,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-09-01'), 0) AS DECIMAL(18, 2)) AS m_2025_09,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-10-01'), 0) AS DECIMAL(18, 2)) AS m_2025_10,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-11-01'), 0) AS DECIMAL(18, 2)) AS m_2025_11,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2025-12-01'), 0) AS DECIMAL(18, 2)) AS m_2025_12,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-01-01'), 0) AS DECIMAL(18, 2)) AS m_2026_01,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-02-01'), 0) AS DECIMAL(18, 2)) AS m_2026_02,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-03-01'), 0) AS DECIMAL(18, 2)) AS m_2026_03,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-04-01'), 0) AS DECIMAL(18, 2)) AS m_2026_04,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-05-01'), 0) AS DECIMAL(18, 2)) AS m_2026_05,
       CAST(coalesce(sum(amount) FILTER (WHERE m = DATE '2026-06-01'), 0) AS DECIMAL(18, 2)) AS m_2026_06
FROM j GROUP BY channel
