-- members whose salted digest begins below 4000 (hexadecimal), a quarter, are held out for testing
SELECT user_id, substr(md5('growthframe:' || user_id), 1, 4) < '4000' AS is_test FROM member_profiles
