SELECT
    *,
    count(*) OVER (
        PARTITION BY referrer_id
        ORDER BY referral_at
        RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW
    ) AS referrals_in_hour
FROM (
    SELECT referrer_id, referral_id, min(referral_at) AS referral_at
    FROM clean_referrals
    WHERE referrer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY referrals_in_hour >= 5
