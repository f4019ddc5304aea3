"""Parse strings from manual exports into typed values. Malformed input yields null and never raises."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from vouchline.functions.clock import to_utc_ntz
from vouchline.functions.text import WHITE_SPACE
from vouchline.schema import ColumnKind

# Strings that spreadsheets and data tools use to represent null.
NULL_MARKERS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}{_TIME_PATTERN}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
)
_OFFSET_LENGTH = len("+00:00")


def read_text(text: Column) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other strings unchanged."""
    return F.when(~text.isin(*_null_marker_literals()), text)


def read_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp as ``timestamp_ntz`` in UTC. Assume UTC if there is no offset.

    The format is validated first because a cast alone also accepts padding and partial dates.
    """
    local_ts = F.left(text, F.length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz")
    offset = F.right(text, F.lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    utc_ts = F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), utc_ts).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), local_ts - offset
    )


def read_strict_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case and surrounding whitespace. Return null for anything else."""
    return F.when(_matches_word(text, "true"), True).when(
        _matches_word(text, "false"), False
    )


def read_flag(text: Column) -> Column:
    """Return whether the string parses as ``true``. Anything else, including null, is false."""
    return F.coalesce(_matches_word(text, "true"), F.lit(False))


def read_whole_number(text: Column, *, signed: bool = False) -> Column:
    """Parse an integer as a bigint so that the keys ``2``, ``02`` and ``2.0`` match; ``2.5`` yields null."""
    sign_pattern = "[+-]?" if signed else ""
    digits = F.substring_index(text, ".", 1)
    return F.when(
        text.rlike(rf"\A{sign_pattern}\d+(?:\.0+)?\z"), digits.try_cast("bigint")
    )


def read_amount(text: Column) -> Column:
    """Extract the first sequence of digits from a description such as ``14 days``, as a bigint."""
    return F.regexp_substr(read_text(text), F.lit(r"\d+")).try_cast("bigint")


STRING_PARSERS = {
    ColumnKind.TEXT: read_text,
    ColumnKind.TIME: read_time,
    ColumnKind.FLAG: read_flag,
    ColumnKind.WHOLE_NUMBER: read_whole_number,
    ColumnKind.AMOUNT: read_amount,
}


def coerce(value: Column, data_type: DataType, kind: ColumnKind) -> Column:
    """Coerce a column of any type to ``kind``, preserving the meaning of values that are already typed."""
    if isinstance(data_type, StringType):
        return STRING_PARSERS[kind](value)
    if kind is ColumnKind.TEXT:
        return (
            F.nanvl(value, F.lit(None))
            if isinstance(data_type, (FloatType, DoubleType))
            else value
        )
    if kind is ColumnKind.TIME and isinstance(data_type, (DateType, TimestampNTZType)):
        return value.cast("timestamp_ntz")
    if kind is ColumnKind.TIME and isinstance(data_type, TimestampType):
        return to_utc_ntz(value)
    if kind is ColumnKind.FLAG and isinstance(data_type, BooleanType):
        return F.coalesce(value, F.lit(False))
    if kind is ColumnKind.WHOLE_NUMBER and isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if kind is ColumnKind.WHOLE_NUMBER and isinstance(data_type, FractionalType):
        return F.when(value % 1 == 0, value.try_cast("bigint"))
    return STRING_PARSERS[kind](value.cast("string"))


@cache
def _null_marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in NULL_MARKERS]


def _matches_word(text: Column, word: str) -> Column:
    return text.rlike(rf"(?i)\A{WHITE_SPACE}*+{word}{WHITE_SPACE}*+\z")
