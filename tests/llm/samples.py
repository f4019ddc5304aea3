"""Synthetic test documents and simple helpers for reading and tokenizing them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names of columns that the operators create, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = """row row_key words lines host kept n_words fingerprint count slab bucket spans window start
    position shingle mentions doc_no length offset pieces matches n_tokens n_bytes _text capture target""".split()


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate lowercase pseudo-random text that is deterministic for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def number_to_word(number: int) -> str:
    return "".join(
        "ba ce di fo gu ha je ki lo mu".split()[int(digit)] for digit in str(number)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long text, duplicate IDs and duplicate rows."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "É\u00a0é \x1c\x85 ΑΣ İ 😀",
        generate_text("long", 30_000),
        "x" * 20_000,
    ]
    texts += [
        "same " * 300,
        generate_text("twin", 80),
        generate_text("twin", 80),
        f"{generate_text('twin', 80)}\n\n{generate_text('more', 9)}",
    ]
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (20, generate_text("repeated", 70), "en", "site", 1)
    return [
        *rows,
        *[duplicate_row] * 3,
        (20, generate_text("other", 70), None, None, None),
        (None, generate_text("twin", 80), "en", "site", 2),
        *[(None, generate_text("nameless", 60), "en", None, 3)] * 2,
        (None, None, None, None, None),
        (-(2**62), generate_text("lowest", 55), "de", "elsewhere", 4),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions from (doc_id, text[, lang, source, n_chars]) rows."""
    padded_rows = [(*row, *(None, "site", None)[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_COLUMNS).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
