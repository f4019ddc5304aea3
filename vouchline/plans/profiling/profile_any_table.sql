WITH cells AS (
    SELECT
        column_name,
        CASE data_type
            WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type)
        END AS spark_type,
        CASE data_type
            WHEN 'VARCHAR' THEN cell
            WHEN 'TIMESTAMP' THEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
        END AS label,
        CASE WHEN data_type NOT IN ('VARCHAR', 'TIMESTAMP')
            THEN nullif(try_cast(cell AS DOUBLE) + 0, 'NaN'::DOUBLE)
        END AS number
    FROM (@cells(lineitem, lineitem))
    JOIN information_schema.columns USING (table_name, column_name)
),
frequencies AS (
    SELECT *, label IS NOT NULL OR number IS NOT NULL AS filled, count(*) AS uses
    FROM cells
    GROUP BY ALL
),
counted AS (
    SELECT
        column_name,
        spark_type,
        sum(uses)::BIGINT AS row_count,
        sum(if(filled, 0, uses))::BIGINT AS null_count,
        count(*) FILTER (filled) AS distinct_count,
        first(f ORDER BY uses DESC, label, number) FILTER (filled) AS commonest,
        min(number) AS min_value,
        max(number) AS max_value
    FROM frequencies f
    GROUP BY ALL
)
SELECT
    column_name,
    spark_type AS data_type,
    row_count,
    null_count,
    @percent(null_count, row_count) AS null_pct,
    distinct_count,
    @percent(distinct_count, row_count) AS distinct_pct,
    if(distinct_count < row_count, commonest.label, NULL) AS top_value,
    if(distinct_count < row_count, commonest.number, NULL) AS top_number,
    if(distinct_count < row_count, commonest.uses, NULL) AS top_value_freq,
    min_value,
    max_value
FROM counted
