-- A deleted state and an otherwise equal undeleted one are the same to the legacy report.
WITH undeleted AS (
    SELECT
        user_id AS referrer_id,
        membership_expired_date AS referrer_membership_expired,
        timezone_homeclub AS referrer_timezone,
        true AS referrer_is_deleted
    FROM clean_user_logs
    WHERE NOT is_deleted
),
seen AS (
    SELECT * REPLACE (
        referrer_timezone IS NULL AS referrer_is_deleted,
        if(EXISTS (SELECT 1 FROM user_referrals WHERE @text(referral_reward_id) IS NULL), 0, reward_value)
            AS reward_value
    )
    FROM judged_referrals
    ANTI JOIN undeleted
        USING (referrer_id, referrer_membership_expired, referrer_timezone, referrer_is_deleted)
)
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
    if(
        reward_value > 0,
        converted AND is_active AND NOT referrer_is_deleted AND referee_reward_granted,
        rightly_open
    ) AS is_business_logic_valid
FROM seen
