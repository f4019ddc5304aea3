WITH cells AS (
    @cells(user_referrals, clean_referrals)
    UNION ALL @cells(user_referral_logs, clean_referral_logs)
    UNION ALL @cells(paid_transactions, clean_transactions)
    UNION ALL @cells(user_logs, clean_user_logs)
    UNION ALL @cells(lead_log, clean_leads)
    UNION ALL @cells(referral_rewards, clean_rewards)
    UNION ALL @cells(user_referral_statuses, clean_statuses)
)
SELECT
    table_name,
    row_no,
    column_name,
    CASE
        WHEN ends_with(column_name, '_at') OR ends_with(column_name, '_date') THEN 'timestamp'
        WHEN starts_with(column_name, 'is_') THEN 'boolean'
        WHEN column_name IN (
            'id', 'referral_reward_id', 'user_referral_status_id', 'reward_value', 'reward_type'
        ) THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    CASE data_type
        WHEN 'timestamp' THEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
        ELSE cell
    END AS value_text
FROM cells
