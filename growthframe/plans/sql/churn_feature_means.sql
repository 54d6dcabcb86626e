-- mean of each feature for members who stayed and who left
WITH f AS (
    SELECT churn, CASE WHEN age BETWEEN 16 AND 80 THEN age END AS age, CAST(near_location AS INTEGER) AS near_location,
           CAST(partner AS INTEGER) AS partner, CAST(promo_friends AS INTEGER) AS promo_friends, CAST(phone AS INTEGER) AS phone,
           CAST(group_visits AS INTEGER) AS group_visits, contract_period, avg_additional_charges, month_to_end_contract,
           lifetime_months, avg_class_frequency_total, avg_class_frequency_current_month,
           avg_class_frequency_total - avg_class_frequency_current_month AS freq_drop
    FROM member_profiles
), l AS (
    UNPIVOT (SELECT churn, CAST(COLUMNS(* EXCLUDE (churn)) AS DOUBLE) FROM f) ON COLUMNS(* EXCLUDE (churn))
    INTO NAME feature VALUE v
)
SELECT feature, avg(v) FILTER (WHERE churn = 0) AS mean_stayed, avg(v) FILTER (WHERE churn = 1) AS mean_left,
       avg(v) FILTER (WHERE churn = 1) - avg(v) FILTER (WHERE churn = 0) AS diff,
       CAST(count(v) FILTER (WHERE churn = 0) AS BIGINT) AS n_stayed, CAST(count(v) FILTER (WHERE churn = 1) AS BIGINT) AS n_left
FROM l GROUP BY feature
