SELECT
    referrer_id,
    referral_id,
    bool_or(is_success) AS successful,
    bool_or(is_business_logic_valid) AS has_valid_row,
    bool_or(is_success AND is_business_logic_valid) AS valid_success,
    max(if(is_success AND is_business_logic_valid, reward_value, 0)) AS valid_reward,
    max(reward_value) AS reward,
    min(referral_at) AS first_at,
    max(referral_at) AS last_at
FROM judged_referrals
WHERE referrer_id IS NOT NULL
GROUP BY ALL
