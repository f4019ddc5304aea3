"""Queries that run each corpus operator on a full table in a Parquet directory, hashing long outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.llm.decontamination import find_contamination
from vouchline.llm.identifiers import KINDS
from vouchline.llm.licenses import scan_licenses
from vouchline.llm.main_text import extract_main_text
from vouchline.llm.packing import chunk_documents, pack_chunks
from vouchline.llm.privacy import find_pii_spans
from vouchline.llm.quality import evaluate_quality
from vouchline.llm.simhash import cluster_near_duplicates
from vouchline.llm.substrings import remove_repeated_passages
from vouchline.llm.token_counts import longest_prefix_within, prefix_token_counts
from vouchline.operators.frames import alias_columns
from vouchline.sources.exports import read_table

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and its source's failure rate."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in the context window."""
    docs = read_table(spark, data_dir, "documents")
    return prefix_token_counts(
        docs, resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(F.col("prefix_tokens"), CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the deduplicated text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document shares with the benchmark and hash the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join(item_ids, ","), 256),
            contaminated="n_hit > 0",
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind and list the spans of identifiers and revealing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return find_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*KINDS)), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, with a checksum of each chunk's token IDs."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions and locate the base phrase matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    base_matches = F.filter("matches", lambda match: match.is_base)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size(base_matches).cast("long"),
            first_word=F.array_min(base_matches.start),
            last_word=F.array_max(base_matches.start),
            base_labels=format_labels(base_matches),
            labels=format_labels(F.col("matches")),
            score=F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        ),
    )
