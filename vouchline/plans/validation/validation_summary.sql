SELECT
    (SELECT count(*) FROM clean_referrals) AS input_rows,
    (SELECT count(DISTINCT referral_id) FROM clean_referrals) AS referrals,
    count(*) AS report_rows,
    count(*) FILTER (is_business_logic_valid) AS valid_rows,
    count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows,
    (SELECT count(*) FROM clean_referral_logs WHERE is_reward_granted) AS granted_log_rows,
    (SELECT count(*) FROM clean_referral_logs WHERE NOT is_reward_granted) AS ungranted_log_rows
FROM validate_referrals
