SELECT
    referral_id,
    referrer_id,
    referee_id,
    referral_at,
    referral_status,
    transaction_id,
    transaction_status,
    transaction_type,
    reward_value,
    referee_reward_granted,
    referrer_membership_expired,
    referrer_is_deleted,
    referral_source_category,
    is_business_logic_valid
FROM judged_referrals
