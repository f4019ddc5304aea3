"""Parse CSV text stored in a column without the fixed schema that ``from_csv`` requires.

Records are delimited by LF or CRLF and fields by commas. A field that starts with a quote extends to
its closing quote, may contain commas, line breaks and doubled quotes, and keeps any trailing text.
All other quotes and backslashes are literal characters, and nothing is trimmed.

All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_SKIPPED = rf"(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+"
_NEXT_RECORD = rf"\G{_SKIPPED}(?!\z)({_RECORD}(?=\r?\n|\z)|(?s:.++))"


def split_records(content: Column) -> Column:
    """The text of each record, without empty lines. An unclosed quote runs to the end."""
    return F.regexp_extract_all(content, F.lit(_NEXT_RECORD), 1)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text of one or more records ends inside a quoted field."""
    return ~text.rlike(rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_FIELD}\z")


def count_fields(record: Column) -> Column:
    """Return the number of fields in a record."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_extract_raw_fields(record))).otherwise(
        comma_count + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    unquoted = F.transform(_extract_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*+)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
