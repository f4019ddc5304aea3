"""Factories for small raw test tables. All names, ids and phone numbers are synthetic.

The default rows join to form one valid, successful referral; tests override only what differs.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vouchline.schema import RAW_COLUMNS
from vouchline.sources.exports import Tables

Rows = Sequence[Mapping[str, object]]


def make_referral(referral_id="r1", **overrides) -> dict:
    return {
        "referral_at": "2025-03-10T08:00:00Z",
        "referral_id": referral_id,
        "referee_id": "guest",
        "referee_name": "vel oru",
        "referee_phone": "phone-guest",
        "referral_reward_id": "1",
        "referral_source": "User Sign Up",
        "referrer_id": "u1",
        "transaction_id": "t1",
        "updated_at": "2025-03-11T08:00:00Z",
        "user_referral_status_id": 2,
    } | overrides


def make_referral_log(user_referral_id="r1", **overrides) -> dict:
    return {
        "id": 1,
        "user_referral_id": user_referral_id,
        "source_transaction_id": None,
        "created_at": "2025-03-12T08:00:00Z",
        "is_reward_granted": "TRUE",
    } | overrides


def make_transaction(transaction_id="t1", **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "transaction_status": "PAID",
        "transaction_at": "2025-03-11T08:00:00.25Z",
        "transaction_location": "NORTH",
        "timezone_transaction": "Asia/Jakarta",
        "transaction_type": "NEW",
    } | overrides


def make_user_log(user_id="u1", **overrides) -> dict:
    return {
        "id": 1,
        "user_id": user_id,
        "name": "Zim Tav",
        "phone_number": "phone-member",
        "homeclub": "NORTH",
        "timezone_homeclub": "Asia/Makassar",
        "membership_expired_date": "2026-06-01",
        "is_deleted": "false",
    } | overrides


def make_lead(lead_id="l1", **overrides) -> dict:
    return {
        "id": 1,
        "lead_id": lead_id,
        "source_category": "Offline",
        "created_at": "2025-03-01T08:00:00Z",
        "preferred_location": "NORTH",
        "timezone_location": "Asia/Jayapura",
        "current_status": "Opened",
    } | overrides


def make_reward(reward_id="1", value="14 days") -> dict:
    return {
        "id": reward_id,
        "reward_value": value,
        "created_at": "2024-01-01",
        "reward_type": 1,
    }


def make_status(status_id: int, description: str) -> dict:
    return {"id": status_id, "description": description, "created_at": "2024-01-01"}


def make_source_tables(**overrides: Rows) -> dict[str, Rows]:
    """Return default rows for all seven source tables, with optional per-table overrides."""
    return {
        "user_referrals": [make_referral()],
        "user_referral_logs": [make_referral_log()],
        "paid_transactions": [make_transaction()],
        "user_logs": [make_user_log()],
        "lead_log": [make_lead()],
        "referral_rewards": [make_reward()],
        "user_referral_statuses": [
            make_status(1, "Menunggu"),
            make_status(2, "Berhasil"),
            make_status(3, "Tidak Berhasil"),
        ],
    } | overrides


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    if name not in RAW_COLUMNS:
        return pa.Table.from_pylist(rows)
    arrow_types = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema(
        [(column, arrow_types[dtype]) for column, dtype in RAW_COLUMNS[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_tables(spark: SparkSession, **tables: Rows) -> Tables:
    dataframes = {
        name: spark.createDataFrame(to_arrow_table(name, rows))
        for name, rows in tables.items()
    }
    return Tables(spark, dataframes)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Append the rows to each table's directory as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def write_csv_tables(folder: Path, **tables: Rows) -> str:
    """Write each table as a single CSV file in the Excel dialect."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, to_arrow_table(name, rows).column_names)
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)
