-- z-scores with means and sample deviations of training members (user_id not divisible by 4)
WITH f AS (
    SELECT user_id, user_id % 4 = 0 AS is_test, avg_additional_charges, month_to_end_contract,
           CAST(lifetime_months AS DOUBLE) AS lifetime_months, avg_class_frequency_total,
           avg_class_frequency_current_month, CAST(CASE WHEN age BETWEEN 16 AND 80 THEN age END AS DOUBLE) AS age
    FROM member_profiles
), s AS (
    SELECT avg(avg_additional_charges) m1, stddev_samp(avg_additional_charges) s1, avg(month_to_end_contract) m2,
           stddev_samp(month_to_end_contract) s2, avg(lifetime_months) m3, stddev_samp(lifetime_months) s3,
           avg(avg_class_frequency_total) m4, stddev_samp(avg_class_frequency_total) s4,
           avg(avg_class_frequency_current_month) m5, stddev_samp(avg_class_frequency_current_month) s5,
           avg(age) m6, stddev_samp(age) s6
    FROM f WHERE NOT is_test
)
SELECT user_id, is_test,
       CASE WHEN s1 > 0 THEN (avg_additional_charges - m1) / s1 END AS z_avg_additional_charges,
       CASE WHEN s2 > 0 THEN (month_to_end_contract - m2) / s2 END AS z_month_to_end_contract,
       CASE WHEN s3 > 0 THEN (lifetime_months - m3) / s3 END AS z_lifetime_months,
       CASE WHEN s4 > 0 THEN (avg_class_frequency_total - m4) / s4 END AS z_avg_class_frequency_total,
       CASE WHEN s5 > 0 THEN (avg_class_frequency_current_month - m5) / s5 END AS z_avg_class_frequency_current_month,
       CASE WHEN s6 > 0 THEN (age - m6) / s6 END AS z_age
FROM f CROSS JOIN s
