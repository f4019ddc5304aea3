WITH keys (table_name, key_column) AS (
    VALUES
        ('user_referrals', 'referral_id'),
        ('paid_transactions', 'transaction_id'),
        ('user_logs', 'user_id'),
        ('lead_log', 'lead_id')
),
cells AS (
    SELECT
        *,
        max(if(column_name = key_column, value_text, NULL))
            OVER (PARTITION BY table_name, row_no) AS key_value
    FROM cleaned_cells
    JOIN keys USING (table_name)
    WHERE column_name NOT IN ('id', 'current_status')
),
whole_rows AS (
    SELECT table_name, key_value, row_no, list(value_text ORDER BY column_name) AS version
    FROM cells
    GROUP BY ALL
),
differing AS (
    SELECT table_name, key_value, column_name, ordinal_position
    FROM cells
    JOIN information_schema.columns USING (table_name, column_name)
    GROUP BY ALL
    HAVING count(DISTINCT [value_text]) > 1
)
SELECT *
FROM (
    SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS versions
    FROM whole_rows
    GROUP BY ALL
)
JOIN (
    SELECT
        table_name,
        key_value,
        string_agg(column_name, ',' ORDER BY ordinal_position) AS differing_columns
    FROM differing
    GROUP BY ALL
) USING (table_name, key_value)
