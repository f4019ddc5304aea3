SELECT
    r.referral_id,
    r.referral_at,
    r.referral_source,
    r.referrer_id,
    r.referee_id,
    s.description AS referral_status,
    coalesce(w.reward_value, 0) AS reward_value,
    r.transaction_id,
    t.transaction_status,
    t.transaction_at,
    t.timezone_transaction,
    t.transaction_type,
    coalesce(u.membership_expired_date, TIMESTAMP '1900-01-01') AS referrer_membership_expired,
    coalesce(u.is_deleted, true) AS referrer_is_deleted,
    u.timezone_homeclub AS referrer_timezone,
    o.source_transaction_id,
    g.grants IS NOT NULL AS referee_reward_granted,
    l.lead_id IS NOT NULL AS lead_matched,
    l.timezone_location AS lead_timezone,
    CASE r.referral_source
        WHEN 'User Sign Up' THEN 'Online'
        WHEN 'Draft Transaction' THEN 'Offline'
        WHEN 'Lead' THEN l.source_category
    END AS referral_source_category
FROM clean_referrals r
LEFT JOIN clean_statuses s ON s.id = r.user_referral_status_id
LEFT JOIN clean_rewards w ON w.id = r.referral_reward_id
LEFT JOIN clean_transactions t ON t.transaction_id = r.transaction_id
LEFT JOIN (
    SELECT DISTINCT user_id, membership_expired_date, is_deleted, timezone_homeclub
    FROM clean_user_logs
) u ON u.user_id = r.referrer_id
LEFT JOIN (
    SELECT DISTINCT user_referral_id, source_transaction_id FROM clean_referral_logs
) o ON o.user_referral_id = r.referral_id
LEFT JOIN granted_referrals g ON g.referral_id = r.referral_id
LEFT JOIN first_lead_rows l
    ON l.lead_id = if(r.referral_source = 'Lead', o.source_transaction_id, NULL)
