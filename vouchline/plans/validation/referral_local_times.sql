SELECT
    referral_id,
    zone_origin,
    effective_timezone,
    local_referral_at,
    local_transaction_at,
    @month(local_referral_at) AS referral_month,
    @month(local_transaction_at) AS transaction_month
FROM judged_referrals
