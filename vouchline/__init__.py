"""Referral validation and data quality on Spark.

The top-level API covers the core pipeline: load, clean, profile, validate and write. See
``vouchline.jobs`` for all built-in jobs.
"""

from vouchline.operators.cleaning import clean_table, clean_tables
from vouchline.operators.profiling import profile_table
from vouchline.plans.batch import run_batch
from vouchline.plans.profiling.profiles import profile_tables
from vouchline.plans.validation.report import build_report
from vouchline.plans.validation.rules import Policy
from vouchline.session import build_session
from vouchline.sources.csv_folder import load_csv_folder
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.report_csv import write_report_csv

__all__ = [
    "Policy",
    "Tables",
    "build_report",
    "build_session",
    "clean_table",
    "clean_tables",
    "load_csv_folder",
    "profile_table",
    "profile_tables",
    "read_tables",
    "run_batch",
    "write_report_csv",
]
