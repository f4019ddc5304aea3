from __future__ import annotations

import random
from hashlib import sha256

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
from vouchline.llm.queries import repeated_passages
from vouchline.llm.substrings import (
    MIN_SHARD_BYTES,
    assign_shards,
    compute_shard_bytes,
    remove_repeated_passages,
)


def reference_substring_removal(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row[:2] for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_on_whitespace(text), window):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        words = split_on_whitespace(text)
        indexed_ngrams = (
            enumerate(word_ngrams(words, window)) if doc_id is not None else ()
        )
        removed_positions = {
            start + offset
            for start, ngram in indexed_ngrams
            if first_doc_by_ngram[ngram] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def test_sample_matches_reference(spark, sample_dir):
    expected = reference_substring_removal(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected_hashed = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected_hashed)


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (2, 40), (7, 3), (12, 2)])
def test_removes_frequent_repeats_in_random_text(spark, window, vocabulary):
    rows = [(n * 37 % 101, generate_text(n, n % 70, vocabulary)) for n in range(130)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, slab_bytes=600
    )
    assert_same_rows(
        result_df.drop("repeats"), reference_substring_removal(rows, window)
    )


def test_removes_shared_excerpts_at_any_offset(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 130).split()
    rows = []
    for n in range(150):
        start = rng.randrange(80)
        excerpt = " \n".join(
            passage[start : start + rng.choice([30, 49, 50, 50, 51, 55])]
        )
        rows.append(
            (n, f"{generate_text(n, n % 31)} {excerpt} {generate_text(-n - 1, n % 7)}")
        )
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), slab_bytes=5000
    )
    assert_same_rows(result_df.drop("repeats"), reference_substring_removal(rows, 50))


def test_repeated_spans_are_maximal_and_include_source_doc_id(spark):
    first = generate_text("first", 120)
    second = generate_text("second", 50)
    rows = [(1, first), (2, second), (3, f"own words {first} more {second}")]
    repeats = {
        row.doc_id: row.repeats
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert repeats == {1: [], 2: [], 3: [(2, 122, 1), (123, 173, 2)]}


@pytest.mark.parametrize(
    "flood",
    [(50, generate_text(3, 60)), (None, generate_text(3, 60)), (None, None)],
    ids=["repeated", "nameless", "blank"],
)
def test_duplicate_rows_do_not_skew_shards(spark, flood):
    rows = [*((n, generate_text(n % 70, 60)) for n in range(100)), *[flood] * 400]
    docs_df = create_documents_df(spark, rows)
    sharded_df, _ = assign_shards(docs_df, slab_bytes=5000, slabs_per_bucket=2)
    assert (
        max(row["count"] for row in sharded_df.groupBy("slab").count().collect()) < 100
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, slab_bytes=5000).drop("repeats"),
        reference_substring_removal(rows, 50),
    )


@pytest.mark.parametrize("text_bytes", [0, 10**9, 10**12, 10**14])
def test_shard_size_is_bounded_and_scales_with_bucket_count(text_bytes):
    shard_bytes = compute_shard_bytes(text_bytes, slabs_per_bucket=2)
    num_buckets = text_bytes / shard_bytes / 2
    assert (
        MIN_SHARD_BYTES <= shard_bytes <= 64 << 20 and shard_bytes >= 60 * num_buckets
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    result_df = remove_repeated_passages(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(result_df.drop("repeats"), reference_substring_removal(rows, 50))
