SELECT
    table_name,
    column_name,
    data_type,
    row_count,
    printf('%.4f%%', null_pct) AS null_text,
    printf('%.4f%%', distinct_pct) AS distinct_text,
    coalesce(top_value || ' → ' || format('{:,}', top_value_freq), '—') AS top_text
FROM profile_all_tables
