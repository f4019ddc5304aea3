"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each benchmark item is split into sliding windows, represented as sets of word shingles with offsets.
A document span that contains m of a window's n shingles must contain one of its n - m + 1 rarest. Only
that prefix is joined to the documents, so common phrases generate no candidates. Candidates are pruned
by length and position filters, then verified word by word.

Postings store the few words needed for verification, so full texts are never shuffled. An instruction
shared by many items may also appear in many documents, so both benchmark joins are skew joins, split by
output row count. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchline.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    split_normalized_words,
    row_key,
    text_or_empty,
    exclude_documents,
)
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join, skew_join
from vouchline.sources.scratch import ScratchTable, materialize, materialize_result


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark text in documents."""

    window_words: int = 10
    """Window length in words. A shorter, non-empty item forms a single window."""

    min_containment: float = 1.0
    """Minimum fraction of a window's shingles that must match at their offsets. 1 requires an exact match."""

    shingle_words: int = 4

    max_broadcast_shingles: int = 2_000_000
    """Maximum number of distinct 8-byte shingle hashes to broadcast. Larger benchmarks use a shuffle join."""

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's word count (``n_words``), contaminated word count (``n_hit``) and matches.

    ``spans`` holds the ``[start, end)`` word offsets of each match, and ``item_ids`` holds the sorted
    ids of the matching ``benchmark`` rows (``item_id``, ``text``). Null and empty texts have zero words.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Duplicate items count
    once, duplicate documents each get a row, other columns are ignored, and an empty benchmark matches nothing.
    """
    windows = materialize(extract_benchmark_windows(benchmark, overlap.window_words))
    matches = materialize_result(lambda: find_window_matches(docs, windows, overlap))
    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    spans = matches.groupBy("row_key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    matched_items = (
        skew_join(
            matches.select("row_key", "window").distinct(), windows, "window", "inner"
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    joined_df = join(
        docs.select("doc_id", row_key(), n_words),
        spans.join(matched_items, "row_key"),
        "row_key",
    )
    result_df = joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    return result_df.withColumn("n_hit", _count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    windows = materialize(extract_benchmark_windows(benchmark, overlap.window_words))
    return exclude_documents(docs, find_window_matches(docs, windows, overlap))


def extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, where ``window`` is an array of words."""
    items = benchmark.select(
        "item_id", split_normalized_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    starts_df = items.withColumn(
        "start", F.explode(_ngram_starts(F.col("words"), window_words))
    )
    return starts_df.select(
        "item_id", F.slice("words", F.col("start") + 1, window_words).alias("window")
    ).distinct()


def find_window_matches(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``row_key``, ``start`` and ``window`` for each benchmark window match in a document."""
    shingles = _explode_window_shingles(windows, overlap)
    postings = materialize(_postings(docs, shingles, overlap))
    prefixes = materialize(_select_prefix_shingles(shingles, postings, overlap))
    return _verify_candidates(
        _generate_candidates(postings, prefixes), postings, overlap
    )


def _explode_window_shingles(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    window = F.col("window")
    offsets_df = (
        windows.select(window)
        .distinct()
        .withColumn("offset", F.explode(_ngram_starts(window, overlap.shingle_words)))
    )
    return materialize(
        offsets_df.withColumn(
            "shingle", _hash_shingle(window, F.col("offset"), overlap.shingle_words)
        )
    )


def _postings(
    docs: DataFrame, shingles: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each occurrence of a benchmark shingle in a document, with the words at that position in ``seen``."""
    short_lengths = shingles.select(F.size("window").alias("n")).filter(
        F.col("n") < overlap.shingle_words
    )
    widths = [overlap.shingle_words, *short_lengths.agg(F.collect_set("n")).first()[0]]
    vocab_table = ScratchTable(shingles.select("shingle").distinct())
    vocab_df = (
        F.broadcast(vocab_table.rows)
        if vocab_table.count <= overlap.max_broadcast_shingles
        else vocab_table.rows
    )

    words = F.col("words")
    position = F.col("position")
    tokenized_docs = docs.select(
        row_key(), split_normalized_words(text_or_empty()).alias("words")
    )
    doc_shingles = tokenized_docs.withColumn(
        "position", F.explode(_ngram_starts(words, min(widths)))
    ).select(
        "row_key",
        position,
        F.size(words).alias("n_words"),
        F.slice(words, position + 1, overlap.shingle_words).alias("seen"),
        F.explode(
            F.array(*(_hash_shingle(words, position, width) for width in widths))
        ).alias("shingle"),
    )
    return doc_shingles.join(vocab_df, "shingle", "semi")


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where k is the number of allowed mismatches."""
    frequencies = join(shingles, postings.groupBy("shingle").count(), "shingle")
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    ranked_shingles = frequencies.withColumn("rarity", rarity_rank)
    prefix_length = _shingle_count(overlap) - _required_shingles(overlap) + 1
    return ranked_shingles.filter(F.col("rarity") <= prefix_length).select(
        "shingle", "window", "offset"
    )


def _generate_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    prefix_matches = skew_join(postings.drop("seen"), prefixes, "shingle", "inner")
    candidates = prefix_matches.withColumn("start", F.expr("position - offset"))
    has_min_length = F.col("n_words") >= F.size("window")
    in_bounds = F.col("start").between(0, F.col("n_words") - F.size("window"))
    return (
        candidates.filter(has_min_length & in_bounds)
        .select("row_key", "start", "window")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Keep candidates with the required number of exact shingle matches at the expected offsets."""
    offset = F.col("offset")
    width = F.least(F.size("window"), F.lit(overlap.shingle_words))
    expected_df = candidates.withColumn(
        "offset", F.explode(_ngram_starts(F.col("window"), overlap.shingle_words))
    )
    # Force a sort-merge join: the stored postings compress so well that Spark would underestimate a broadcast.
    observed_df = (
        postings.select("row_key", "position", "seen").distinct().hint("merge")
    )
    joined_df = expected_df.withColumn("position", F.col("start") + offset).join(
        observed_df, ["row_key", "position"]
    )
    exact_matches = joined_df.filter(
        F.slice("window", offset + 1, width) == F.slice("seen", 1, width)
    )
    match_counts = exact_matches.groupBy("row_key", "start", "window").count()
    return match_counts.filter(F.col("count") >= _required_shingles(overlap)).drop(
        "count"
    )


def _shingle_count(overlap: OverlapConfig) -> Column:
    return F.greatest(F.size("window") - overlap.shingle_words + 1, F.lit(1))


def _required_shingles(overlap: OverlapConfig) -> Column:
    return F.ceil(
        _shingle_count(overlap) * F.lit(overlap.min_containment).cast("decimal(10, 9)")
    )


def _ngram_starts(words: Column, width: int) -> Column:
    """Return the start offsets of all n-grams of ``width`` words. Shorter inputs get a single offset, 0."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    """Hash up to ``width`` words from ``start``. Hash collisions only produce extra candidates."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(width)))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end.cast("long"))
        return F.struct(
            *alias_columns(
                end=end, total=acc.total + end - F.greatest(acc.end, span.start)
            )
        )

    return F.aggregate(
        spans, F.expr("struct(0L AS end, 0L AS total)"), merge_span
    ).total
