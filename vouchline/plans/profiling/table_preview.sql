SELECT
    table_name,
    row_no::INT AS row_no,
    column_name,
    coalesce(value_text, '—') AS cell_text,
    greatest(max(row_no) OVER (PARTITION BY table_name) - 30, 0) AS more_rows
FROM cleaned_cells
QUALIFY row_no <= 30
