SELECT DISTINCT * FROM typed_members WHERE COLUMNS(*) IS NOT NULL
