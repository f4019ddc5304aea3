SELECT
    transaction_at::DATE AS transaction_day,
    count(*) AS row_count,
    count(*) - count(
        transaction_id || transaction_status || transaction_at || transaction_location
        || timezone_transaction || transaction_type
    ) AS incomplete_rows,
    count(timezone_transaction) - count(zone) AS unknown_zone_rows
FROM typed_payments
LEFT JOIN known_zones ON zone = timezone_transaction
GROUP BY transaction_day
