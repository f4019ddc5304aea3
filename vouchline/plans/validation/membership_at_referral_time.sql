WITH snapshots AS (
    SELECT *
    FROM clean_user_logs
    JOIN (
        SELECT user_log_id AS id, min(@time(snapshot_at)) AS taken_at FROM user_log_times GROUP BY ALL
    ) USING (id)
),
chosen AS (
    SELECT DISTINCT ON (referrer_id, referral_at) referral_at AS asked_at, snapshots.*
    FROM clean_referrals JOIN snapshots ON user_id = referrer_id AND taken_at <= referral_at
    ORDER BY taken_at DESC, id DESC, membership_expired_date DESC, is_deleted DESC
),
joined AS (
    SELECT
        r.referral_id,
        referrer_id,
        referee_id,
        referral_at,
        s.description AS referral_status,
        r.transaction_id,
        transaction_status,
        transaction_type,
        coalesce(w.reward_value, 0) AS reward_value,
        g.grants IS NOT NULL AS referee_reward_granted,
        coalesce(membership_expired_date, TIMESTAMP '1900-01-01') AS referrer_membership_expired,
        coalesce(is_deleted, true) AS referrer_is_deleted,
        CASE referral_source
            WHEN 'User Sign Up' THEN 'Online'
            WHEN 'Draft Transaction' THEN 'Offline'
            WHEN 'Lead' THEN source_category
        END AS referral_source_category,
        u.id AS snapshot_id,
        taken_at AS snapshot_at,
        @local(referral_at, timezone_transaction) AS referred,
        @local(transaction_at, timezone_transaction) AS paid
    FROM clean_referrals r
    LEFT JOIN clean_statuses s ON s.id = user_referral_status_id
    LEFT JOIN clean_rewards w ON w.id = referral_reward_id
    LEFT JOIN clean_transactions t ON t.transaction_id = r.transaction_id
    LEFT JOIN chosen u ON user_id = referrer_id AND asked_at = referral_at
    LEFT JOIN (
        SELECT DISTINCT user_referral_id, source_transaction_id FROM clean_referral_logs
    ) o ON user_referral_id = r.referral_id
    LEFT JOIN granted_referrals g ON g.referral_id = r.referral_id
    LEFT JOIN first_lead_rows ON lead_id = source_transaction_id
)
SELECT
    * EXCLUDE (snapshot_id, snapshot_at, referred, paid),
    @verdict(referral_at::DATE) AS is_business_logic_valid,
    snapshot_id,
    snapshot_at,
    CASE
        WHEN snapshot_id IS NULL THEN 'unknown'
        WHEN referrer_is_deleted THEN 'deleted'
        WHEN referrer_membership_expired < referral_at::DATE THEN 'expired'
        ELSE 'active'
    END AS membership
FROM joined
