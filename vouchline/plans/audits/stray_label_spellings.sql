WITH spellings AS (
    SELECT table_name, column_name, @text(cell) AS spelling, count(*) AS row_count
    FROM raw_cells
    WHERE column_name IN (
        'referral_source', 'transaction_status', 'transaction_location', 'timezone_transaction',
        'transaction_type', 'homeclub', 'timezone_homeclub', 'source_category', 'preferred_location',
        'timezone_location', 'current_status'
    )
    GROUP BY ALL
)
SELECT
    *,
    first_value(spelling) OVER alike AS usual_spelling,
    first_value(row_count) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (
    PARTITION BY
        table_name,
        column_name,
        lower(regexp_replace(spelling, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
