"""Character-by-character reference CSV parser used to verify the Spark jobs."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from vouchline.functions.coercion import NULL_MARKERS
from vouchline.schema import COLUMN_KINDS, ColumnKind


def parse(content: str) -> list[list[str | None]] | None:
    """Return the header and null-padded records, or None if the CSV is empty or malformed."""
    text = content.removeprefix("\ufeff")
    records, pos = [], 0

    def at_line_end() -> bool:
        return pos == len(text) or text.startswith(("\n", "\r\n"), pos)

    while pos < len(text):
        if at_line_end():
            pos = text.index("\n", pos) + 1
            continue
        fields = [""]
        in_quotes = False
        at_field_start = True
        while in_quotes or not at_line_end():
            if pos == len(text):
                return None
            char, is_delimiter = text[pos], False
            if in_quotes and text.startswith('""', pos):
                fields[-1] += '"'
                pos += 1
            elif char == '"' and (in_quotes or at_field_start):
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                fields.append("")
                is_delimiter = True
            else:
                fields[-1] += char
            pos, at_field_start = pos + 1, is_delimiter
        records.append(fields)
    if not records or max(map(len, records)) > len(records[0]):
        return None
    return [record + [None] * (len(records[0]) - len(record)) for record in records]


def read_value(column: str, text: str | None) -> object:
    kind = COLUMN_KINDS.get(column, ColumnKind.TEXT)
    if kind is ColumnKind.FLAG:
        return (text or "").strip().lower() == "true"
    if text is None or text in NULL_MARKERS:
        return None
    if kind is ColumnKind.TEXT:
        return text
    if kind is ColumnKind.TIME:
        return _parse_timestamp(text)
    pattern = r"([0-9]+)" if kind is ColumnKind.AMOUNT else r"\A([0-9]+)(\.0+)?\Z"
    digits = re.search(pattern, text)
    return int(digits[1]) if digits and int(digits[1]) < 2**63 else None


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
