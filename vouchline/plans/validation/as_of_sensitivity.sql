WITH dates AS (
    SELECT (DATE '2025-06-09' + to_months(step::INT))::DATE AS as_of FROM range(13) AS steps (step)
),
successes AS (
    SELECT as_of, referral_id, count(*) AS row_count, max(reward_value) AS reward
    FROM dates
    JOIN judged_referrals ON referrer_membership_expired >= as_of
    WHERE converted AND NOT referrer_is_deleted AND referee_reward_granted
    GROUP BY ALL
)
SELECT
    as_of,
    coalesce(sum(row_count), 0)::BIGINT
        + (SELECT count(*) FROM judged_referrals WHERE rightly_open AND NOT is_rewarded) AS valid_rows,
    count(referral_id) AS valid_successes,
    coalesce(sum(reward), 0)::BIGINT AS reward_total
FROM dates
LEFT JOIN successes USING (as_of)
GROUP BY as_of
