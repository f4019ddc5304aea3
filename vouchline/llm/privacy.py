"""Information-theoretic PII redaction (based on Sánchez and Batet, 2016).

Masking an address is of little use if a nearby name re-identifies the person. The protected
*entities* are the direct identifiers from ``identifiers.py``, and corpus statistics measure how much a
term t discloses about an entity c::

    disclosure = PMI(c; t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

N counts all documents, n(c) and n(t) those containing the entity or the term, and n(c, t) those containing
both at any distance. A score of 1 means the term is as identifying as the identifier itself. A term that
reaches the threshold is generalised to a prefix, or redacted if the prefix also reaches it. This applies
throughout every document containing the entity, so a name is masked in a greeting as well as a signature.
Every entity is scored, so one that occurs only once causes the rarest words in its document to be masked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.batches import (
    add_package_to_worker_path,
    map_text_batches,
    to_valid_utf8,
    split_batch,
)
from vouchline.llm.corpus import to_keyed_rows, row_key, text_or_empty
from vouchline.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join, skew_join
from vouchline.sources.scratch import materialize, materialize_result

SPAN_KINDS = (*KINDS, "term")
# Longer runs of letters are split into several terms to bound the key size.
_TERM = re.compile(r"[^\W\d_]{2,64}")
_FINDINGS_SCHEMA = """mentions array<struct<kind string, start int, end int, entity string>>,
    places array<struct<term string, start array<int>, end array<int>>>"""


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for masking terms that co-occur with a direct identifier."""

    max_disclosure: float = 0.8
    """A term is masked if it discloses at least this fraction of an entity's information content."""

    stem_letters: int = 3
    """Length of the prefix kept when a term is generalised."""


def find_pii_spans(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start and then in ``SPAN_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Only documents with an identifier have spans; null or empty text has none. IDs may be null,
    duplicate rows are counted and returned separately, other columns are ignored, and empty input
    returns no rows.
    """
    spans = materialize_result(lambda: _collect_spans_by_row(docs, policy))
    docs_with_spans = join(docs.select("doc_id", row_key()), spans, "row_key")
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans from ``find_pii_spans`` in ``text``, preserving all rows and columns.

    Overlapping spans use the first span's replacement. Texts without spans, including nulls, are
    unchanged, and those that fail the identifier prefilter skip the shuffle. If ``length_column`` is
    given, it is updated with the new length of each redacted text.
    """
    may_contain_pii = text_or_empty().rlike(PREFILTER_PATTERN)
    spans = materialize_result(lambda: _collect_spans_by_row(docs, policy))
    docs_with_spans = join(
        to_keyed_rows(docs.filter(may_contain_pii)), spans, "row_key"
    )
    redacted_text = F.arrow_udf(_replace_spans, "string")(
        to_valid_utf8("row.text"), "spans"
    )
    row = F.col("row").withField("text", F.coalesce(redacted_text, "row.text"))
    if length_column:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return (
        docs_with_spans.select(row.alias("row"))
        .select("row.*")
        .union(docs.filter(~may_contain_pii))
    )


def find_revealing_terms(
    docs: DataFrame, findings: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (``entity``, ``term``) pairs that reach the threshold, with their ``disclosure`` and ``replacement``.

    ``findings`` is the materialized output of ``extract_entity_mentions(docs)``.
    """
    entities = _assign_entity_cohorts(findings)
    _, revealing_terms = _score_disclosure_pairs(docs, findings, entities, policy)
    return join(entities, revealing_terms, "cohort", "inner").select(
        "entity", "term", "disclosure", "replacement"
    )


def extract_entity_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per document with identifiers. ``doc_no`` is stable only after materialization.

    ``mentions`` lists the identifiers. ``places`` lists every term in the document with the start and end
    offsets of its occurrences outside identifiers, so terms can be located without rereading the text.
    """
    candidates = docs.filter(text_or_empty().rlike(PREFILTER_PATTERN))
    findings = map_text_batches(
        candidates,
        [row_key()],
        _FINDINGS_SCHEMA,
        lambda texts: [_extract_findings(text) for text in texts],
    )
    return findings.filter("size(mentions) > 0").withColumn(
        "doc_no", F.monotonically_increasing_id()
    )


def compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents containing each lowercased ``term`` of two or more letters."""
    add_package_to_worker_path(docs.sparkSession)
    batch_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        _count_terms, "term string, docs long"
    )
    return batch_counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))


def _collect_spans_by_row(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    findings = materialize(extract_entity_mentions(docs))
    mentions = findings.select("row_key", F.inline("mentions"))
    identifier_spans = mentions.select("row_key", "kind", "start", "end").withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    pairs, revealing_terms = _score_disclosure_pairs(
        docs, findings, _assign_entity_cohorts(findings), policy
    )
    distinct_spans = identifier_spans.unionByName(
        _find_term_spans(findings, pairs, revealing_terms)
    ).distinct()
    kind_rank = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
    sortable_span = F.struct(
        "start",
        kind_rank,
        F.struct("kind", "start", "end", "replacement").alias("span"),
    )
    return distinct_spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list(sortable_span)).span.alias("spans")
    )


def _assign_entity_cohorts(findings: DataFrame) -> DataFrame:
    """Return each ``entity`` with its document frequency (``entity_docs``) and scoring ``cohort``.

    Entities that occur only in the same text have identical scores. They share a cohort, so a long list of
    addresses is joined to its terms only once. Every other entity gets its own cohort.
    """
    doc_entities = findings.select(
        "doc_no",
        "row_key.content",
        F.explode(F.array_distinct("mentions.entity")).alias("entity"),
    )
    cohort_expr = "if(min(content) = max(content), concat('#', min(doc_no)), entity)"
    return materialize(
        doc_entities.groupBy("entity").agg(
            *alias_columns(entity_docs="count(*)", cohort=cohort_expr)
        )
    )


def _score_disclosure_pairs(
    docs: DataFrame, findings: DataFrame, entities: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_generate_candidate_pairs`` output and the (``cohort``, ``term``) pairs that reach the threshold."""
    num_docs = docs.count()
    doc_freqs = materialize(compute_document_frequencies(docs))
    # Since n(c, t) <= n(c), terms with a higher document frequency cannot reach the threshold.
    max_doc_freq = F.col("entity_docs") * F.pow(
        num_docs / F.col("entity_docs"), 1 - policy.max_disclosure
    )
    pairs = _generate_candidate_pairs(
        findings, entities.withColumn("max_term_docs", F.ceil(max_doc_freq)), doc_freqs
    )
    term_counts = pairs.groupBy("cohort", "entity_docs", "term", "term_docs").agg(
        *alias_columns(with_term="count(*)", is_readable="any(is_readable)")
    )
    stem = F.left("term", F.lit(policy.stem_letters)).alias("stem")
    # A stem's most frequent term gives a lower bound on its document frequency, which errs towards redaction.
    # If that term exceeds max_doc_freq, the stem is safe anyway; otherwise the pairs include all of its terms.
    stem_freqs = doc_freqs.groupBy(stem).agg(F.max("term_docs").alias("stem_docs"))
    stem_counts = pairs.groupBy("cohort", stem).agg(
        F.count_distinct("doc_no").alias("with_stem")
    )

    def score_disclosure(joint_count_col: str, marginal_count_col: str) -> Column:
        information_content = F.log(num_docs / F.col("entity_docs"))
        return F.try_divide(
            information_content
            + F.log(F.col(joint_count_col) / F.col(marginal_count_col)),
            information_content,
        )

    scored = term_counts.filter("is_readable").select(
        "*", stem, score_disclosure("with_term", "term_docs").alias("disclosure")
    )
    flagged = scored.filter(F.col("disclosure") >= policy.max_disclosure)
    stem_is_safe = (
        score_disclosure("with_stem", "stem_docs") < policy.max_disclosure
    ) & F.expr("stem <> term")
    replacement = F.when(stem_is_safe, F.concat("stem", F.lit("*"))).otherwise(
        "[REDACTED]"
    )
    revealing_terms = join(
        join(flagged, stem_counts, ["cohort", "stem"], "inner"),
        stem_freqs,
        "stem",
        "inner",
    )
    return pairs, revealing_terms.select(
        "cohort", "term", "disclosure", replacement.alias("replacement")
    )


def _generate_candidate_pairs(
    findings: DataFrame, entities: DataFrame, doc_freqs: DataFrame
) -> DataFrame:
    """Pair each document's cohorts with its terms whose document frequency is at most ``max_term_docs``."""
    doc_entities = findings.select(
        "doc_no", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    cohorts = materialize(
        join(doc_entities, entities, "entity", "inner").drop("entity").distinct()
    )
    freq_limits = cohorts.groupBy("doc_no").agg(F.max("max_term_docs").alias("widest"))
    term_offsets = findings.select("doc_no", F.inline("places"))
    doc_terms = join(
        term_offsets.select(
            "doc_no", "term", *alias_columns(is_readable="size(start) > 0")
        ),
        doc_freqs,
        "term",
        "inner",
    )
    rare_terms = materialize(
        join(doc_terms, freq_limits, "doc_no", "inner")
        .filter("term_docs <= widest")
        .drop("widest")
    )
    return materialize(
        skew_join(rare_terms, cohorts, "doc_no", "inner").filter(
            "term_docs <= max_term_docs"
        )
    )


def _find_term_spans(
    findings: DataFrame, pairs: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return a span for each occurrence of a term in documents containing an entity it reveals."""
    # If a term reveals several entities, full redaction takes precedence over generalisation.
    strictest = F.min_by("replacement", F.endswith("replacement", F.lit("*"))).alias(
        "replacement"
    )
    masked_terms = (
        join(pairs, revealing_terms, ["cohort", "term"], "inner")
        .groupBy("doc_no", "term")
        .agg(strictest)
    )
    term_offsets = findings.select("doc_no", "row_key", F.inline("places"))
    return join(
        term_offsets, materialize(masked_terms), ["doc_no", "term"], "inner"
    ).select(
        "row_key",
        F.lit("term").alias("kind"),
        F.inline(F.arrays_zip("start", "end")),
        "replacement",
    )


def _extract_findings(text: str) -> tuple[list[tuple], list[tuple]]:
    identifiers = find_identifiers(text)
    if not identifiers:
        return [], []
    term_offsets = {term: ([], []) for term in _distinct_terms(text, identifiers)}
    cursor = 0
    for start, end in [
        *((ident.start, ident.end) for ident in identifiers),
        (len(text), len(text)),
    ]:
        for match in _TERM.finditer(text, cursor, start):
            starts, ends = term_offsets[match[0].lower()]
            starts.append(match.start())
            ends.append(match.end())
        cursor = max(cursor, end)
    return identifiers, [(term, *spans) for term, spans in term_offsets.items()]


def _distinct_terms(text: str, identifiers: list[Identifier]) -> set[str]:
    """Return a text's distinct terms, including those inside identifiers, splitting at identifier boundaries."""
    boundaries = sorted(
        {
            0,
            len(text),
            *(pos for ident in identifiers for pos in (ident.start, ident.end)),
        }
    )
    return set().union(
        *(
            map(str.lower, _TERM.findall(text, start, end))
            for start, end in pairwise(boundaries)
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for sub_batch in split_batch(batch):
            for text in sub_batch[0].to_pylist():
                # Only an email address can start or end within a run of letters.
                counts.update(
                    _distinct_terms(text, find_identifiers(text) if "@" in text else [])
                )
        yield pa.record_batch(
            {
                "term": pa.array(list(counts), pa.string()),
                "docs": pa.array(list(counts.values()), pa.int64()),
            }
        )


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, doc_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in doc_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    redacted = (
        redact(text.as_py(), doc_spans) if doc_spans else None
        for text, doc_spans in zip(texts, spans.to_pylist())
    )
    return pa.array(redacted, pa.string())
