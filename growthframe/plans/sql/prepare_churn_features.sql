-- model-ready member features: impossible ages nulled, flags as 0/1, gender normalised, frequency drop
SELECT user_id, upper(trim(gender)) AS gender, CASE WHEN age BETWEEN 16 AND 80 THEN age END AS age,
       CAST(near_location AS INTEGER) AS near_location, CAST(partner AS INTEGER) AS partner,
       CAST(promo_friends AS INTEGER) AS promo_friends, CAST(phone AS INTEGER) AS phone,
       CAST(group_visits AS INTEGER) AS group_visits, contract_period, avg_additional_charges, month_to_end_contract,
       lifetime_months, avg_class_frequency_total, avg_class_frequency_current_month,
       avg_class_frequency_total - avg_class_frequency_current_month AS freq_drop, churn
FROM member_profiles
