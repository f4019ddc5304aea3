"""Shared corpus helpers for word tokenization and joining results back to their source rows."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.joins import join

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII letters, digits and non-ASCII characters. Java tests the ranges in order, so
# the most common comes first; the equivalent negated character class is 20x slower.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace without normalizing the tokens."""
    return F.regexp_extract_all(text, F.lit(NON_WHITESPACE_PATTERN), 0)


def split_normalized_words(text: Column) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing only A-Z."""
    lowercase_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def evaluate_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``fn``. Inside a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(expr), lambda value: fn(value))[0]


def row_key(*extra_cols: str) -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Identical rows share a key.

    ``extra_cols`` lists any additional columns that the result depends on.
    """
    content_hash = F.xxhash64("text", *extra_cols).alias("content")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), content_hash).alias(
        "row_key"
    )


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``row_key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))


def exclude_documents(
    docs: DataFrame, rejected_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected_df`` on ``row_key``, preserving all document columns."""
    rejected_keys = rejected_df.select("row_key").distinct()
    return join(
        to_keyed_rows(docs, *extra_cols), rejected_keys, "row_key", "anti"
    ).select("row.*")
