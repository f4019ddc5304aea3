from __future__ import annotations

import math
from hashlib import sha256

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    split_normalized_words,
    generate_text,
    word_ngrams,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from vouchline.llm.queries import benchmark_overlap

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "ONE"),
    (4, "é\u00a0é"),
    (5, "ΑΣ İ"),
    (None, generate_text("other", 12)),
]
EDGE_CASE_ITEMS += [
    (10, generate_text("twin", 25).upper()),
    (9, generate_text("twin", 10)),
    (9, generate_text("twin", 10)),
    (6, "same, same"),
]


def items(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def reference_contamination(rows, benchmark):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        if words := split_normalized_words(text):
            for ngram in word_ngrams(words, min(10, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), tuple(sorted(item_ids))


def summary(df):
    return [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in df.collect()
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)


def test_edge_case_rows_and_items_match_reference(spark):
    actual = find_contamination(
        add_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        items(spark, EDGE_CASE_ITEMS),
    )
    assert_same_rows(
        summary(actual), reference_contamination(edge_case_rows(), EDGE_CASE_ITEMS)
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(max_broadcast_shingles=0), OverlapConfig()],
    ids=["shuffled", "broadcast"],
)
def test_frequent_random_overlaps_match_reference(spark, settings, overlap):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(n, generate_text(n, n, vocabulary=3)) for n in range(90)]
    benchmark = [
        (n, generate_text(("item", n), 3 + n % 14, vocabulary=3)) for n in range(60)
    ]
    actual = find_contamination(
        create_documents_df(spark, rows), items(spark, benchmark), overlap
    )
    assert_same_rows(summary(actual), reference_contamination(rows, benchmark))


def test_handles_skew_from_shared_instruction(spark, settings):
    skew_conf = {
        "spark.vouchline.skew.fanOut": 4,
        "spark.vouchline.skew.rowsPerTask": 1600,
    }
    settings({"spark.sql.autoBroadcastJoinThreshold": -1, **skew_conf})
    instruction = generate_text("instruction", 12)
    benchmark = [
        (n, f"{instruction} {generate_text(('question', n), 4)}") for n in range(40)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 5)} {instruction if n % 3 else ''} {generate_text(('question', n), 4)}",
        )
        for n in range(90)
    ]
    actual = find_contamination(
        create_documents_df(spark, rows), items(spark, benchmark)
    )
    assert_same_rows(summary(actual), reference_contamination(rows, benchmark))


def test_partial_containment_finds_all_matching_windows(spark):
    rows = [(n, generate_text(n, 40, vocabulary=2)) for n in range(30)]
    item_windows = word_ngrams(
        split_normalized_words(generate_text("item", 14, vocabulary=2)), 10
    )
    overlap = OverlapConfig(min_containment=0.7, shingle_words=2)
    actual = find_contamination(
        create_documents_df(spark, rows),
        items(spark, [(1, generate_text("item", 14, 2))]),
        overlap,
    )

    def find_match_starts(text):
        return [
            start
            for start, doc_window in enumerate(
                word_ngrams(split_normalized_words(text), 10)
            )
            if any(
                sum(
                    a == b
                    for a, b in zip(word_ngrams(doc_window, 2), word_ngrams(w, 2))
                )
                >= math.ceil(0.7 * 9)
                for w in item_windows
            )
        ]

    expected = {doc_id: find_match_starts(text) for doc_id, text in rows}
    assert any(expected.values())
    assert {
        row.doc_id: [span.start for span in row.spans] for row in actual.collect()
    } == expected


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    docs = add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = docs.collect()
    clean_rows = [
        row
        for row, contamination in zip(
            rows, reference_contamination(rows, EDGE_CASE_ITEMS)
        )
        if not contamination[2]
    ]
    assert_same_rows(drop_contaminated(docs, items(spark, EDGE_CASE_ITEMS)), clean_rows)


@pytest.mark.parametrize(
    "rows, benchmark",
    [([], EDGE_CASE_ITEMS), ([(1, "one")], [])],
    ids=["documents", "benchmark"],
)
def test_empty_tables(spark, rows, benchmark):
    actual = find_contamination(
        create_documents_df(spark, rows), items(spark, benchmark)
    )
    assert_same_rows(summary(actual), reference_contamination(rows, benchmark))
