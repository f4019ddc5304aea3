SELECT user_referral_id AS referral_id, count(*) AS grants, min(created_at) AS first_granted_at
FROM clean_referral_logs
WHERE is_reward_granted AND user_referral_id IS NOT NULL
GROUP BY ALL
