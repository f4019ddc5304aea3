SELECT DISTINCT
    referral_id,
    transaction_id,
    referral_at,
    transaction_at,
    (epoch_us(transaction_at) - epoch_us(referral_at)) / 1e6 AS lag_seconds
FROM clean_referrals
JOIN clean_transactions USING (transaction_id)
WHERE transaction_status = 'PAID'
    AND transaction_at > referral_at
    AND transaction_at <= referral_at + INTERVAL 744 HOURS
