"""Read and write the validation report in the CSV format that downstream consumers expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.formatting import time_text
from vouchline.schema import REPORT_COLUMNS, VERDICT
from vouchline.sources.storage import Storage, join_path

REPORT_FOLDER = "report"
SINGLE_FILE_NAME = "report.csv"
_UTC_OFFSET = "+00:00"


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write UTF-8 CSV part files with headers, escaping quotes by doubling and preserving whitespace."""
    df.write.csv(
        path,
        mode=mode,
        compression=compression,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report_csv(
    report: DataFrame, output_dir: str, *, single_file: bool = False
) -> dict[bool, int]:
    """Overwrite ``<output_dir>/report`` with the report and return the row count for each verdict.

    With ``single_file``, the folder contains one ``report.csv``. Validation still runs in parallel,
    but a single task writes all the output, so use it only for small reports.
    """
    folder = join_path(output_dir, REPORT_FOLDER)
    text_df = report.select(*(_as_text(name).alias(name) for name in REPORT_COLUMNS))
    observation = Observation()
    counts = (
        F.count_if(F.col(VERDICT) == str(verdict)).alias(str(verdict))
        for verdict in (True, False)
    )
    write_csv(
        (text_df.repartition(1) if single_file else text_df).observe(
            observation, *counts
        ),
        folder,
        mode="overwrite",
    )
    if single_file:
        storage = Storage(report.sparkSession)
        (part_file,) = storage.matches(folder, "part-*")
        storage.rename(part_file.path, join_path(folder, SINGLE_FILE_NAME))
    return {verdict: observation.get[str(verdict)] for verdict in (True, False)}


def read_report_text(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report with every column as a string. Empty fields become null."""
    return spark.read.csv(
        join_path(output_dir, REPORT_FOLDER),
        schema=", ".join(f"{name} string" for name in REPORT_COLUMNS),
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
    )


def read_report_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report and cast each column to its declared type."""
    return read_report_text(spark, output_dir).select(
        *(_from_text(name).alias(name) for name in REPORT_COLUMNS)
    )


def _as_text(name: str) -> Column:
    value = F.col(name)
    if REPORT_COLUMNS[name] == "boolean":
        return F.when(value, "True").when(~value, "False")
    if REPORT_COLUMNS[name] != "timestamp_ntz":
        return value.cast("string")
    text = time_text(value)
    if name == "referral_at":
        text = F.concat(text, F.lit(_UTC_OFFSET))
    else:
        text = F.replace(text, F.lit(" 00:00:00.000000"))
    return F.replace(text, F.lit(".000000"))


def _from_text(name: str) -> Column:
    text = F.replace(name, F.lit(_UTC_OFFSET)) if name == "referral_at" else F.col(name)
    return text.cast(REPORT_COLUMNS[name])
