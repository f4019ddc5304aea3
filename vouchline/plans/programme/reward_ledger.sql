SELECT
    *,
    sum(reward_total) OVER (PARTITION BY referrer_id ORDER BY grant_month)::BIGINT AS running_reward
FROM (
    SELECT
        referrer_id,
        @month(first_granted_at) AS grant_month,
        count(*) AS grants,
        sum(reward)::BIGINT AS reward_total,
        sum(if(valid_success, 0, reward))::BIGINT AS disputed_reward
    FROM referral_outcomes
    JOIN granted_referrals USING (referral_id)
    WHERE first_granted_at IS NOT NULL
    GROUP BY ALL
)
