-- users by acquisition channel and region with row and column shares
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS rn
                                FROM app_sessions) WHERE rn = 1
), ft AS (SELECT lower(trim(channel)) AS channel, coalesce(region, 'unknown') AS region FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS k FROM s WHERE user_id IS NOT NULL) WHERE k = 1), c AS (SELECT channel, region, count(*) AS users FROM ft GROUP BY 1, 2)
SELECT channel, region, CAST(users AS BIGINT) AS users, users / sum(users) OVER (PARTITION BY channel) AS row_share, users / sum(users) OVER (PARTITION BY region) AS col_share FROM c
