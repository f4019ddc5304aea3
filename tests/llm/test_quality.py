from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    word_ngrams,
    split_on_whitespace,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.quality import fit_beta_prior, evaluate_quality, keep_good_documents
from vouchline.llm.queries import document_quality

SIGNALS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(doc_id, text, *_):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_signals_match_reference(spark):
    rows = edge_case_rows() + [
        (100 + n, generate_text(n, n, vocabulary=2).replace(" ce ce ", "\n<ce>\n"))
        for n in range(60)
    ]
    quality_df = evaluate_quality(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        quality_df.select(SIGNALS), [reference_signals(*row) for row in rows]
    )


def test_sample_data_matches_reference_signals_and_labels(spark, large_dir):
    quality_rows = document_quality(spark, large_dir).collect()
    rows = read_table_rows(large_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in quality_rows], [reference_signals(*row) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in quality_rows)
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in quality_rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_rejects_host_only_with_sufficient_evidence(spark):
    host_counts = {f"fair{n}": (n % 4, 20) for n in range(30)} | {
        "farm": (54, 60),
        "new": (2, 3),
        None: (9, 10),
    }
    rows = [
        (
            None,
            "too short" if n < failures else generate_text((host, n), 40),
            "en",
            host,
            0,
        )
        for host, (failures, total) in host_counts.items()
        for n in range(total)
    ]
    quality_rows = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert {row.host for row in quality_rows if row.host_rejected} == {"farm"}
    assert all(
        row.kept == (not row.base_failed and row.host != "farm") for row in quality_rows
    )
    failure_rates = {row.host: row.host_failure_rate for row in quality_rows}
    assert (
        failure_rates[None] is None
        and 0.1 < failure_rates["new"] < 0.5 < failure_rates["farm"] < 0.9
    )


def test_fit_beta_prior_recovers_parameters(spark):
    rng = random.Random(1)
    host_counts = [
        (rng.binomialvariate(size, rng.betavariate(2, 8)), size)
        for size in [3, 10, 200] * 2000
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_counts, "host_failures long, host_documents long"),
        1,
        1000,
    )
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.15)


def test_filter_keeps_passing_rows_unchanged(spark):
    docs = add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    filtered_df = keep_good_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df, [row for row in docs.collect() if not reference_signals(*row)[-1]]
    )


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
