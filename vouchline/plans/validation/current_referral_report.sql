-- Descending order puts nulls last, so they are the least values.
WITH referrals AS (
    SELECT DISTINCT ON (referral_id) updated_at AS version, * FROM clean_referrals ORDER BY ALL DESC
),
payments AS (
    SELECT DISTINCT ON (transaction_id) transaction_at AS version, *
    FROM clean_transactions
    ORDER BY ALL DESC
),
members AS (SELECT DISTINCT ON (user_id) * FROM clean_user_logs ORDER BY ALL DESC),
rewards AS (SELECT DISTINCT ON (id) created_at AS version, * FROM clean_rewards ORDER BY ALL DESC),
statuses AS (SELECT DISTINCT ON (id) created_at AS version, * FROM clean_statuses ORDER BY ALL DESC),
logs AS (
    SELECT user_referral_id, max(source_transaction_id) AS source, bool_or(is_reward_granted) AS given
    FROM clean_referral_logs
    GROUP BY ALL
),
joined AS (
    SELECT
        referral_id,
        referrer_id,
        referee_id,
        referral_at,
        description AS referral_status,
        r.transaction_id,
        transaction_status,
        transaction_type,
        coalesce(reward_value, 0) AS reward_value,
        coalesce(given, false) AS referee_reward_granted,
        coalesce(membership_expired_date, TIMESTAMP '1900-01-01') AS referrer_membership_expired,
        coalesce(is_deleted, true) AS referrer_is_deleted,
        CASE referral_source
            WHEN 'User Sign Up' THEN 'Online'
            WHEN 'Draft Transaction' THEN 'Offline'
            WHEN 'Lead' THEN source_category
        END AS referral_source_category,
        @local(referral_at, timezone_transaction) AS referred,
        @local(transaction_at, timezone_transaction) AS paid
    FROM referrals r
    LEFT JOIN statuses ON statuses.id = user_referral_status_id
    LEFT JOIN rewards ON rewards.id = referral_reward_id
    LEFT JOIN payments ON payments.transaction_id = r.transaction_id
    LEFT JOIN members ON user_id = referrer_id
    LEFT JOIN logs ON user_referral_id = referral_id
    LEFT JOIN first_lead_rows ON lead_id = source
)
SELECT
    * EXCLUDE (referred, paid),
    @verdict(TIMESTAMP '2025-12-09') AS is_business_logic_valid
FROM joined
