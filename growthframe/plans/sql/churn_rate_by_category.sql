-- churn rate for each value of each categorical member attribute
WITH f AS (
    SELECT churn, upper(trim(gender)) AS gender, CAST(contract_period AS VARCHAR) AS contract_period,
           CAST(CAST(near_location AS INTEGER) AS VARCHAR) AS near_location, CAST(CAST(partner AS INTEGER) AS VARCHAR) AS partner,
           CAST(CAST(promo_friends AS INTEGER) AS VARCHAR) AS promo_friends, CAST(CAST(phone AS INTEGER) AS VARCHAR) AS phone,
           CAST(CAST(group_visits AS INTEGER) AS VARCHAR) AS group_visits
    FROM member_profiles
), l AS (
    SELECT 'gender' AS attribute, gender AS value, churn FROM f
    UNION ALL SELECT 'contract_period' AS attribute, contract_period AS value, churn FROM f
    UNION ALL SELECT 'near_location' AS attribute, near_location AS value, churn FROM f
    UNION ALL SELECT 'partner' AS attribute, partner AS value, churn FROM f
    UNION ALL SELECT 'promo_friends' AS attribute, promo_friends AS value, churn FROM f
    UNION ALL SELECT 'phone' AS attribute, phone AS value, churn FROM f
    UNION ALL SELECT 'group_visits' AS attribute, group_visits AS value, churn FROM f
)
SELECT attribute, coalesce(value, 'unknown') AS value, CAST(count(*) AS BIGINT) AS members,
       CAST(sum(churn) AS BIGINT) AS churned, sum(churn) / count(*) AS churn_rate,
       count(*) / (SELECT count(*) FROM member_profiles) AS share
FROM l GROUP BY 1, 2
