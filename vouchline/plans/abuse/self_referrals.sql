SELECT
    referral_id,
    referrer_id,
    bool_or((referee_id = referrer_id) IS TRUE) AS same_id,
    bool_or(user_id IS NOT NULL) AS same_phone,
    bool_or(grants IS NOT NULL) AS reward_granted
FROM clean_referrals
LEFT JOIN granted_referrals USING (referral_id)
LEFT JOIN clean_user_logs ON user_id = referrer_id AND phone_number = referee_phone
WHERE referrer_id IS NOT NULL
GROUP BY referral_id, referrer_id
HAVING same_id OR same_phone
