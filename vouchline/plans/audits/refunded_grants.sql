SELECT
    referral_id,
    transaction_id,
    max(reward_value) AS reward_value,
    bool_or(earned) AS passed_validation,
    max(transaction_at) FILTER (is_paid) AS paid_at,
    max(transaction_at) FILTER (transaction_status = 'REFUNDED') AS refunded_at,
    first_granted_at
FROM judged_referrals
JOIN granted_referrals USING (referral_id)
GROUP BY referral_id, transaction_id, first_granted_at
HAVING refunded_at IS NOT NULL AND (paid_at > refunded_at) IS NOT TRUE
