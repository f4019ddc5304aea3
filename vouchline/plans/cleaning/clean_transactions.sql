SELECT DISTINCT * FROM typed_payments WHERE COLUMNS(*) IS NOT NULL
