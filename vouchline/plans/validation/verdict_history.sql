-- Every referral is judged at every instant at which anything about it becomes known.
WITH versions AS (SELECT coalesce(updated_at, referral_at) AS known_at, * FROM clean_referrals),
instants AS (
    SELECT referral_id, known_at AS from_at FROM versions
    UNION SELECT referral_id, transaction_at FROM versions JOIN clean_transactions USING (transaction_id)
    UNION SELECT user_referral_id, created_at FROM clean_referral_logs
),
referrals AS (
    SELECT DISTINCT ON (v.referral_id, from_at) from_at, updated_at AS version, v.* EXCLUDE (known_at)
    FROM instants i JOIN versions v ON v.referral_id = i.referral_id AND known_at <= from_at
    ORDER BY ALL DESC
),
payments AS (
    SELECT DISTINCT ON (t.transaction_id, asked_at) from_at AS asked_at, transaction_at AS version, t.*
    FROM referrals r
    JOIN clean_transactions t ON t.transaction_id = r.transaction_id AND transaction_at <= from_at
    ORDER BY ALL DESC
),
members AS (SELECT DISTINCT ON (user_id) * FROM clean_user_logs ORDER BY ALL DESC),
rewards AS (SELECT DISTINCT ON (id) created_at AS version, * FROM clean_rewards ORDER BY ALL DESC),
statuses AS (SELECT DISTINCT ON (id) created_at AS version, * FROM clean_statuses ORDER BY ALL DESC),
joined AS (
    SELECT
        referral_id,
        from_at,
        description AS referral_status,
        transaction_status,
        transaction_type,
        coalesce(reward_value, 0) AS reward_value,
        EXISTS (
            SELECT * FROM clean_referral_logs l
            WHERE user_referral_id = referral_id AND is_reward_granted AND (l.created_at > from_at) IS NOT TRUE
        ) AS referee_reward_granted,
        membership_expired_date AS referrer_membership_expired,
        is_deleted AS referrer_is_deleted,
        @local(referral_at, timezone_transaction) AS referred,
        @local(transaction_at, timezone_transaction) AS paid
    FROM referrals r
    LEFT JOIN statuses ON statuses.id = user_referral_status_id
    LEFT JOIN rewards ON rewards.id = referral_reward_id
    LEFT JOIN payments ON payments.transaction_id = r.transaction_id AND asked_at = from_at
    LEFT JOIN members ON user_id = referrer_id
),
states AS (
    SELECT referral_id, from_at, struct_pack(
        referral_status, transaction_status, reward_value, referee_reward_granted,
        is_business_logic_valid := (@verdict(TIMESTAMP '2025-12-09'))
    ) AS state
    FROM joined
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY referral_id ORDER BY from_at)
)
SELECT referral_id, row_number() OVER own AS period_no, from_at, lead(from_at) OVER own AS until_at, state.*
FROM changes
WINDOW own AS (PARTITION BY referral_id ORDER BY from_at)
