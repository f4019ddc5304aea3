"""Structured Streaming jobs that ingest Parquet exports as they arrive in source folders.

Exports arrive days late and are often redelivered, so no stream uses a watermark: results are
independent of arrival order, batch boundaries and restarts. Each ``start_*`` function starts a query
that maintains a stored table, and each ``stream_*`` job runs that query over all available files and
returns the table. Rerunning a job with the same output folder resumes from its checkpoint.
"""
