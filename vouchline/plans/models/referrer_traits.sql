SELECT
    referrer_id,
    count(DISTINCT referral_id) AS referrals,
    count(DISTINCT referral_id) FILTER (description = 'Berhasil') / referrals AS success_share,
    count(DISTINCT referral_id) FILTER (referral_source = 'Lead') / referrals AS lead_share
FROM clean_referrals
LEFT JOIN clean_statuses ON id = user_referral_status_id
WHERE referrer_id IS NOT NULL
GROUP BY referrer_id
