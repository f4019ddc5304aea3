SELECT
    @time(referral_at) AS referral_at,
    @text(referral_id) AS referral_id,
    @text(referee_id) AS referee_id,
    @text(referee_name) AS referee_name,
    @text(referee_phone) AS referee_phone,
    @whole(referral_reward_id) AS referral_reward_id,
    @text(referral_source) AS referral_source,
    @text(referrer_id) AS referrer_id,
    @text(transaction_id) AS transaction_id,
    @time(updated_at) AS updated_at,
    user_referral_status_id
FROM user_referrals
