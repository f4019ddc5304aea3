WITH sizes (table_name, column_count, rows_in, distinct_rows) AS (
    SELECT 'user_referrals', 11, count(*), count(DISTINCT t) FROM typed_referrals t
    UNION ALL SELECT 'user_referral_logs', 5, count(*), count(DISTINCT t) FROM typed_logs t
    UNION ALL SELECT 'paid_transactions', 6, count(*), count(DISTINCT t) FROM typed_payments t
    UNION ALL SELECT 'user_logs', 8, count(*), count(DISTINCT t) FROM typed_members t
    UNION ALL SELECT 'lead_log', 7, count(*), count(DISTINCT t) FROM typed_leads t
    UNION ALL SELECT 'referral_rewards', 4, count(*), count(DISTINCT t) FROM typed_rewards t
    UNION ALL SELECT 'user_referral_statuses', 3, count(*), count(DISTINCT t) FROM typed_statuses t
),
kept AS (
    SELECT table_name, max(row_no) AS kept_rows, count(*) - count(value_text) AS nulls
    FROM cleaned_cells
    GROUP BY table_name
)
SELECT
    table_name,
    column_count,
    rows_in,
    rows_in - distinct_rows AS duplicate_rows,
    distinct_rows - coalesce(kept_rows, 0) AS dropped_rows,
    coalesce(kept_rows, 0) AS rows_out,
    coalesce(nulls, 0) AS null_cells
FROM sizes
LEFT JOIN kept USING (table_name)
