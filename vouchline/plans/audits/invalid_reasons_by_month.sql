WITH invalid AS (
    SELECT
        *,
        @month(local_referral_at) AS referral_month,
        concat_ws(
            ',',
            if(is_rewarded AND NOT is_success, 'reward_without_success', NULL),
            if(is_rewarded AND transaction_id IS NULL, 'reward_without_transaction', NULL),
            if(NOT is_rewarded AND is_paid AND is_after, 'paid_without_reward', NULL),
            if(is_success AND NOT is_rewarded, 'success_without_reward', NULL),
            if(is_before, 'transaction_before_referral', NULL)
        ) AS reasons
    FROM judged_referrals
    WHERE NOT is_business_logic_valid
),
per_referral AS (
    SELECT
        referral_month,
        referral_source_category,
        reason,
        referral_id,
        count(*) AS row_count,
        max(reward_value) AS reward
    FROM (SELECT *, unnest(split(if(reasons = '', 'no_rule', reasons), ',')) AS reason FROM invalid)
    GROUP BY ALL
)
SELECT
    referral_month,
    referral_source_category,
    reason,
    sum(row_count)::BIGINT AS invalid_rows,
    count(*) AS referrals,
    sum(reward)::BIGINT AS reward_total
FROM per_referral
GROUP BY ALL
