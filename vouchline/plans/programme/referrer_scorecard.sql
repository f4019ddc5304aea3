SELECT
    referrer_id,
    count(*) AS referrals,
    count(*) FILTER (successful) AS successes,
    count(*) FILTER (valid_success) AS valid_successes,
    count(*) FILTER (NOT has_valid_row) AS invalid_referrals,
    sum(valid_reward)::BIGINT AS earned_reward,
    invalid_referrals / referrals AS invalid_share,
    min(first_at) AS first_referral_at,
    max(last_at) AS last_referral_at
FROM referral_outcomes
GROUP BY referrer_id
