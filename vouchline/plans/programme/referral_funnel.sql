WITH staged AS (
    SELECT
        *,
        @month(referral_at) AS referral_month,
        transaction_id IS NOT NULL AS stage_1,
        stage_1 AND transaction_status = 'PAID' AS stage_2,
        stage_2 AND referral_status = 'Berhasil' AS stage_3,
        stage_3 AND referee_reward_granted AS stage_4,
        stage_4 AND is_business_logic_valid AS stage_5
    FROM validate_referrals
)
SELECT
    if(
        grouping(referral_month) = 0,
        if(grouping(referral_source_category) = 0, 'month_category', 'month'),
        if(grouping(referral_source_category) = 0, 'category', 'total')
    ) AS grain,
    referral_month,
    referral_source_category,
    count(DISTINCT referral_id) AS referrals,
    count(DISTINCT referral_id) FILTER (stage_1) AS with_transaction,
    count(DISTINCT referral_id) FILTER (stage_2) AS paid,
    count(DISTINCT referral_id) FILTER (stage_3) AS successful,
    count(DISTINCT referral_id) FILTER (stage_4) AS granted,
    count(DISTINCT referral_id) FILTER (stage_5) AS valid_successes
FROM staged
GROUP BY CUBE (referral_month, referral_source_category)
HAVING count(*) > 0
