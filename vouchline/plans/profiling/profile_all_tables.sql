WITH numbered AS (
    SELECT
        *,
        CASE data_type
            WHEN 'bigint' THEN try_cast(value_text AS DOUBLE)
            WHEN 'boolean' THEN (value_text = 'true')::DOUBLE
        END AS number
    FROM cleaned_cells
),
counted AS (
    SELECT
        table_name,
        column_name,
        data_type,
        count(*) AS row_count,
        count(*) - count(value_text) AS null_count,
        count(DISTINCT value_text) AS distinct_count,
        min(number) AS min_value,
        max(number) AS max_value
    FROM numbered
    GROUP BY ALL
)
SELECT
    c.table_name,
    c.column_name,
    data_type,
    row_count,
    null_count,
    @percent(null_count, row_count) AS null_pct,
    distinct_count,
    @percent(distinct_count, row_count) AS distinct_pct,
    value_text AS top_value,
    frequency AS top_value_freq,
    min_value,
    max_value
FROM counted c
LEFT JOIN ranked_values v
    ON v.table_name = c.table_name
    AND v.column_name = c.column_name
    AND value_rank = 1
    AND distinct_count < row_count
