WITH links (table_name, column_name, parent_table, parent_key) AS (
    VALUES
        ('user_referrals', 'user_referral_status_id', 'user_referral_statuses', 'id'),
        ('user_referrals', 'referral_reward_id', 'referral_rewards', 'id'),
        ('user_referrals', 'transaction_id', 'paid_transactions', 'transaction_id'),
        ('user_referrals', 'referrer_id', 'user_logs', 'user_id'),
        ('user_referral_logs', 'user_referral_id', 'user_referrals', 'referral_id')
),
kept (parent_table, parent_key, value_text, is_kept) AS (
    SELECT DISTINCT table_name, column_name, value_text, true FROM cleaned_cells
),
exported (parent_table, value_text, is_exported) AS (
    SELECT 'user_referral_statuses', id::VARCHAR, true FROM typed_statuses
    UNION SELECT 'referral_rewards', id::VARCHAR, true FROM typed_rewards
    UNION SELECT 'paid_transactions', transaction_id, true FROM typed_payments
    UNION SELECT 'user_logs', user_id, true FROM typed_members
    UNION SELECT 'user_referrals', referral_id, true FROM typed_referrals
)
SELECT
    column_name,
    parent_table,
    count(row_no) AS row_count,
    count(row_no) - count(value_text) AS null_rows,
    count(is_kept) AS matched_rows,
    count(value_text) FILTER (is_kept IS NULL) AS orphan_rows,
    count(DISTINCT value_text) FILTER (is_kept IS NULL) AS orphan_keys,
    count(is_exported) FILTER (is_kept IS NULL) AS lost_in_cleaning
FROM links
LEFT JOIN cleaned_cells USING (table_name, column_name)
LEFT JOIN kept USING (parent_table, parent_key, value_text)
LEFT JOIN exported USING (parent_table, value_text)
GROUP BY ALL
