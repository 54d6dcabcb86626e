-- per column of the raw session feed: rows, NULLs, distinct values, min and max as text, mean
SELECT 'session_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(session_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT session_id) AS BIGINT) AS distinct_values, CAST(min(session_id) AS VARCHAR) AS min_value, CAST(max(session_id) AS VARCHAR) AS max_value, avg(CAST(session_id AS DOUBLE)) AS mean
FROM app_sessions
UNION ALL
SELECT 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values, CAST(min(user_id) AS VARCHAR) AS min_value, CAST(max(user_id) AS VARCHAR) AS max_value, avg(CAST(user_id AS DOUBLE)) AS mean
FROM app_sessions
UNION ALL
SELECT 'device' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(device) AS BIGINT) AS nulls,
       CAST(count(DISTINCT device) AS BIGINT) AS distinct_values, CAST(min(device) AS VARCHAR) AS min_value, CAST(max(device) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'region' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(region) AS BIGINT) AS nulls,
       CAST(count(DISTINCT region) AS BIGINT) AS distinct_values, CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(channel) AS BIGINT) AS nulls,
       CAST(count(DISTINCT channel) AS BIGINT) AS distinct_values, CAST(min(channel) AS VARCHAR) AS min_value, CAST(max(channel) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'campaign_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(campaign_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_values, CAST(min(campaign_id) AS VARCHAR) AS min_value, CAST(max(campaign_id) AS VARCHAR) AS max_value, avg(CAST(campaign_id AS DOUBLE)) AS mean
FROM app_sessions
UNION ALL
SELECT 'utm' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(utm) AS BIGINT) AS nulls,
       CAST(count(DISTINCT utm) AS BIGINT) AS distinct_values, CAST(min(utm) AS VARCHAR) AS min_value, CAST(max(utm) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'session_start' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(session_start) AS BIGINT) AS nulls,
       CAST(count(DISTINCT session_start) AS BIGINT) AS distinct_values, strftime(min(session_start) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS min_value, strftime(max(session_start) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'session_end' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(session_end) AS BIGINT) AS nulls,
       CAST(count(DISTINCT session_end) AS BIGINT) AS distinct_values, strftime(min(session_end) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS min_value, strftime(max(session_end) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
UNION ALL
SELECT 'page_views' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(page_views) AS BIGINT) AS nulls,
       CAST(count(DISTINCT page_views) AS BIGINT) AS distinct_values, CAST(min(page_views) AS VARCHAR) AS min_value, CAST(max(page_views) AS VARCHAR) AS max_value, avg(CAST(page_views AS DOUBLE)) AS mean
FROM app_sessions
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ingested_at) AS BIGINT) AS nulls,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS distinct_values, strftime(min(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS min_value, strftime(max(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS max_value, CAST(NULL AS DOUBLE) AS mean
FROM app_sessions
