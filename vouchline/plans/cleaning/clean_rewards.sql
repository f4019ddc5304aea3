SELECT DISTINCT * FROM typed_rewards WHERE COLUMNS(*) IS NOT NULL
