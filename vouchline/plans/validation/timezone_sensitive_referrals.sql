SELECT DISTINCT
    referral_id,
    transaction_id,
    referral_at,
    transaction_at,
    timezone_transaction,
    transaction_at > referral_at AS utc_after,
    is_after AS local_after,
    @month(transaction_at) = @month(referral_at) AS utc_same_month,
    is_same_month AS local_same_month
FROM judged_referrals
WHERE utc_after <> local_after OR utc_same_month <> local_same_month
