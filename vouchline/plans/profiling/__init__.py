"""Column profiling, previews and drift detection for the cleaned tables."""
