"""Maintenance jobs for stored tables and reports."""
