WITH checks AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY user_referral_id ORDER BY created_at)
            + INTERVAL 30 MINUTES AS starts_anew
    FROM clean_referral_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_anew) OVER (PARTITION BY user_referral_id ORDER BY created_at)
            AS session_no
    FROM checks
)
SELECT
    user_referral_id,
    min(created_at) AS first_check_at,
    max(created_at) AS last_check_at,
    count(*) AS checks,
    count(*) FILTER (is_reward_granted) AS grants
FROM numbered
GROUP BY user_referral_id, session_no
