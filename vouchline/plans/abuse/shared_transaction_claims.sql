SELECT
    transaction_id,
    count(DISTINCT referral_id) AS referrals,
    count(DISTINCT referrer_id) AS referrers,
    first(referral_id ORDER BY referral_at, referral_id) AS first_referral_id,
    count(DISTINCT referral_id) FILTER (grants > 0) AS granted_referrals,
    transaction_id IN (
        SELECT transaction_id FROM clean_transactions WHERE transaction_status = 'PAID'
    ) AS is_paid
FROM clean_referrals
LEFT JOIN granted_referrals USING (referral_id)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING referrals >= 2
