WITH cells AS (
    SELECT *
    FROM (SELECT @month(referral_at) AS referral_month, COLUMNS(*)::VARCHAR FROM clean_referrals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE referral_month)))
),
months AS (
    SELECT
        referral_month,
        column_name,
        count(*) AS row_count,
        count(*) - count(cell) AS null_count,
        count(DISTINCT cell) AS distinct_count,
        (count(*) - count(cell)) / count(*) AS null_share,
        count(DISTINCT cell) FILTER (referral_month = first_month) AS new_values
    FROM cells
    LEFT JOIN (
        SELECT column_name, cell, min(referral_month) AS first_month FROM cells GROUP BY ALL
    ) USING (column_name, cell)
    GROUP BY ALL
)
SELECT m.* EXCLUDE new_values, earlier.null_share AS previous_null_share, m.new_values
FROM months m
LEFT JOIN months earlier
    ON earlier.column_name = m.column_name
    AND earlier.referral_month + INTERVAL 1 MONTH = m.referral_month
