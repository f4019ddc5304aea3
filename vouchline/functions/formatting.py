"""Format typed values as strings for reports, profiles and previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from vouchline.functions.clock import to_utc_ntz

NULL_PLACEHOLDER = "\N{EM DASH}"


def time_text(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. Years after 9999 get a plus sign.

    ``date_format`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    text = moment.cast("string")
    unpadded = F.substring_index(F.concat(text, F.lit(".")), ".", 2)
    return F.rpad(unpadded, F.instr(unpadded, ".") + len("SSSSSS"), "0")


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value of any type as a string, rendering ``timestamp`` values in UTC."""
    if isinstance(data_type, TimestampType):
        return time_text(to_utc_ntz(value))
    if isinstance(data_type, TimestampNTZType):
        return time_text(value)
    return value.cast("string")
