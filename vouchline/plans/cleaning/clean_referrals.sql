SELECT DISTINCT *
FROM typed_referrals
WHERE referral_id IS NOT NULL
    AND referral_at IS NOT NULL
    AND referral_source IS NOT NULL
    AND user_referral_status_id IS NOT NULL
