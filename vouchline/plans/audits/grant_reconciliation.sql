SELECT
    referral_id,
    CASE
        WHEN g.grants IS NULL THEN if(earned, 'earned_not_granted', NULL)
        WHEN reward_value IS NULL THEN 'unknown_referral'
        WHEN NOT earned THEN 'granted_not_earned'
        WHEN g.grants > 1 THEN 'granted_twice'
    END AS finding,
    coalesce(g.grants, 0) AS grants,
    reward_value,
    first_granted_at
FROM granted_referrals g
FULL JOIN (
    SELECT referral_id, bool_or(earned) AS earned, max(reward_value) AS reward_value
    FROM judged_referrals
    GROUP BY referral_id
) USING (referral_id)
WHERE finding IS NOT NULL
