SELECT
    id,
    @text(user_referral_id) AS user_referral_id,
    @text(source_transaction_id) AS source_transaction_id,
    @time(created_at) AS created_at,
    @spells(is_reward_granted, true) AS is_reward_granted
FROM user_referral_logs
