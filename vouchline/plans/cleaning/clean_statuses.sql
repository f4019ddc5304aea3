SELECT DISTINCT * FROM typed_statuses WHERE COLUMNS(*) IS NOT NULL
