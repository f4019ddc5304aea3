SELECT
    @whole(id) AS id,
    @amount(reward_value) AS reward_value,
    @time(created_at) AS created_at,
    reward_type
FROM referral_rewards
