WITH cells AS (
    @cells(user_referrals, typed_referrals)
    UNION ALL @cells(user_referral_logs, typed_logs)
    UNION ALL @cells(paid_transactions, typed_payments)
    UNION ALL @cells(user_logs, typed_members)
    UNION ALL @cells(lead_log, typed_leads)
    UNION ALL @cells(referral_rewards, typed_rewards)
    UNION ALL @cells(user_referral_statuses, typed_statuses)
),
checked AS (
    SELECT
        table_name,
        list(cell ORDER BY ordinal_position) AS whole_row,
        max(cell) FILTER (
            column_name = CASE table_name
                WHEN 'user_referrals' THEN 'referral_id'
                WHEN 'paid_transactions' THEN 'transaction_id'
                ELSE 'id'
            END
        ) AS row_key,
        list(column_name ORDER BY ordinal_position) FILTER (
            cell IS NULL AND CASE
                WHEN table_name = 'user_referrals' THEN column_name IN (
                    'referral_at', 'referral_id', 'referral_source', 'user_referral_status_id'
                )
                WHEN table_name IN ('user_referral_logs', 'lead_log') THEN ordinal_position <= 2
                ELSE true
            END
        ) AS missing
    FROM cells
    JOIN information_schema.columns USING (table_name, column_name)
    GROUP BY table_name, row_no
)
SELECT table_name, row_key, array_to_string(missing, ',') AS missing_columns
FROM (SELECT DISTINCT * FROM checked)
WHERE len(missing) >= if(table_name IN ('user_referral_logs', 'lead_log'), 2, 1)
