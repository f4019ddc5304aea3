SELECT
    table_name,
    column_name,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY count(*) DESC, value_text
    )::INT AS value_rank,
    value_text,
    count(*) AS frequency
FROM cleaned_cells
WHERE value_text IS NOT NULL
GROUP BY table_name, column_name, value_text
