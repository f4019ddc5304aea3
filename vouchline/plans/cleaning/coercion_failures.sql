WITH converted (table_name, column_name, read_as) AS (
    VALUES
        ('user_referrals', 'referral_at', 'time'),
        ('user_referrals', 'referral_reward_id', 'whole number'),
        ('user_referrals', 'updated_at', 'time'),
        ('user_referral_logs', 'created_at', 'time'),
        ('user_referral_logs', 'is_reward_granted', 'flag'),
        ('paid_transactions', 'transaction_at', 'time'),
        ('user_logs', 'membership_expired_date', 'time'),
        ('user_logs', 'is_deleted', 'flag'),
        ('lead_log', 'created_at', 'time'),
        ('referral_rewards', 'id', 'whole number'),
        ('referral_rewards', 'reward_value', 'amount'),
        ('referral_rewards', 'created_at', 'time'),
        ('user_referral_statuses', 'created_at', 'time')
),
texts AS (
    SELECT table_name, column_name, read_as, @text(cell) AS raw_text, count(row_no) AS uses
    FROM converted
    LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY ALL
),
tried AS (
    SELECT
        *,
        raw_text IS NOT NULL AND CASE read_as
            WHEN 'time' THEN @time(raw_text) IS NULL
            WHEN 'whole number' THEN @whole(raw_text) IS NULL
            WHEN 'amount' THEN @amount(raw_text) IS NULL
            ELSE NOT @spells(raw_text, true|false)
        END AS unreadable
    FROM texts
)
SELECT
    table_name,
    column_name,
    read_as,
    sum(uses)::BIGINT AS row_count,
    sum(if(raw_text IS NULL, uses, 0))::BIGINT AS missing_count,
    sum(if(unreadable, uses, 0))::BIGINT AS unreadable_count,
    first(raw_text ORDER BY uses DESC, raw_text) FILTER (unreadable) AS top_unreadable
FROM tried
GROUP BY ALL
