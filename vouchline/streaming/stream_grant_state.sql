SELECT
    user_referral_id,
    count(*) AS checks,
    count(*) FILTER (is_reward_granted) AS grants,
    grants > 0 AS reward_granted,
    min(created_at) FILTER (is_reward_granted) AS first_granted_at,
    max(created_at) AS last_checked_at
FROM clean_referral_logs
WHERE user_referral_id IS NOT NULL
GROUP BY user_referral_id
