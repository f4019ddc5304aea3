SELECT
    @text(transaction_id) AS transaction_id,
    @text(transaction_status) AS transaction_status,
    @time(transaction_at) AS transaction_at,
    @text(transaction_location) AS transaction_location,
    @text(timezone_transaction) AS timezone_transaction,
    @text(transaction_type) AS transaction_type
FROM paid_transactions
