SELECT referral_id, bool_or((description = 'Berhasil') IS TRUE) AS succeeded
FROM clean_referrals
LEFT JOIN clean_statuses ON id = user_referral_status_id
GROUP BY referral_id
HAVING min(referral_at) >= TIMESTAMP '2025-08-01'
