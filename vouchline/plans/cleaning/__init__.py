"""Jobs that clean the exports and audit the removed data."""
