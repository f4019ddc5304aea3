WITH zoned AS (
    SELECT
        *,
        CASE
            WHEN timezone_transaction IS NOT NULL THEN ['transaction', timezone_transaction]
            WHEN lead_matched THEN ['lead', lead_timezone]
            WHEN referrer_timezone IS NOT NULL THEN ['referrer', referrer_timezone]
            ELSE ['default', 'Asia/Jakarta']
        END AS choice
    FROM enrich_referrals
),
localized AS (
    SELECT
        *,
        choice[1] AS zone_origin,
        choice[2] AS effective_timezone,
        @local(referral_at, choice[2]) AS local_referral_at,
        @local(transaction_at, timezone_transaction) AS local_transaction_at
    FROM zoned
),
facts AS (
    SELECT
        *,
        (referral_status = 'Berhasil') IS TRUE AS is_success,
        reward_value > 0 AS is_rewarded,
        (transaction_status = 'PAID') IS TRUE AS is_paid,
        (transaction_type = 'NEW') IS TRUE AS is_new,
        (local_transaction_at > local_referral_at) IS TRUE AS is_after,
        (local_transaction_at < local_referral_at) IS TRUE AS is_before,
        (@month(local_transaction_at) = @month(local_referral_at)) IS TRUE AS is_same_month,
        referrer_membership_expired >= TIMESTAMP '2025-12-09' AS is_active
    FROM localized
)
SELECT
    *,
    is_success AND is_rewarded AND is_paid AND is_new AND is_after AND is_same_month AS converted,
    converted AND is_active AND NOT referrer_is_deleted AS earned,
    (referral_status IN ('Menunggu', 'Tidak Berhasil')) IS TRUE AS is_open,
    is_open AND NOT is_before AND NOT (is_paid AND is_after) AS rightly_open,
    earned AND referee_reward_granted OR rightly_open AND NOT is_rewarded AS is_business_logic_valid
FROM facts
