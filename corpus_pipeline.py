"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and
processes the full output of the previous stage. All stages but the last preserve the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.llm.decontamination import drop_contaminated
from vouchline.llm.packing import chunk_documents, pack_chunks
from vouchline.llm.privacy import sanitize
from vouchline.llm.quality import keep_good_documents
from vouchline.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from vouchline.llm.simhash import drop_near_duplicates
from vouchline.session import configure_session
from vouchline.sources.exports import read_table
from vouchline.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or have a rejected source."""
    configure_session(spark)
    return keep_good_documents(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of near-duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, keeping all rows and updating the length of modified ones."""
    configure_session(spark)
    return sanitize(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs and sequence position. Null text is treated as empty."""
    configure_session(spark)
    chunks = chunk_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            materialized = scope.keep(stage(spark, docs, sf_dir), replaces=materialized)
        docs = materialized.rows
    return docs
