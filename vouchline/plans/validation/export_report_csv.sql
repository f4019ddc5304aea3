SELECT * REPLACE (
    strftime(referral_at, '%Y-%m-%d %H:%M:%S')
        || if(microsecond(referral_at) % 1000000 = 0, '', strftime(referral_at, '.%f'))
        || '+00:00' AS referral_at,
    reward_value::VARCHAR AS reward_value,
    if(referee_reward_granted, 'True', 'False') AS referee_reward_granted,
    regexp_replace(
        strftime(referrer_membership_expired, '%Y-%m-%d %H:%M:%S.%f'), '( 00:00:00)?\.000000$', ''
    ) AS referrer_membership_expired,
    if(referrer_is_deleted, 'True', 'False') AS referrer_is_deleted,
    if(is_business_logic_valid, 'True', 'False') AS is_business_logic_valid
)
FROM validate_referrals
