"""Jobs that process CSV files uploaded by clubs."""
