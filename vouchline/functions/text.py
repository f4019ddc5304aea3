"""String helpers for column names, whitespace and title casing."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal without making one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def normalize_column_name(name: str) -> str:
    """Strip and lowercase a column name, replacing each space with an underscore."""
    return name.strip().lower().replace(" ", "_")


def standard_name_of(header: Column) -> Column:
    """Apply the ``normalize_column_name`` rules to a column of header names."""
    return F.translate(F.lower(strip(header)), " ", "_")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``d'oru-zim`` becomes ``D'Oru-Zim``.

    ``initcap`` alone does not start a new word after an apostrophe, an underscore or a digit.
    """
    words = F.regexp_extract_all(text, F.lit(f"(?s)(?=.)[{_CASED}]*+[^{_CASED}]*+"), 0)
    return F.array_join(F.transform(words, F.initcap), "")
