from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    word_ngrams,
    split_on_whitespace,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.queries import near_duplicates
from vouchline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(
                    components[src] | components[dst], components[src] | components[dst]
                )
            )
    return components


def find_close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    return [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in doc_fingerprints
                    if other_fp in components[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def test_sample_matches_brute_force_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )


@pytest.mark.parametrize(
    "distance, cell_size", [(0, 32), (1, 3), (2, 1), (2, 8), (2, 10_000), (3, 40)]
)
def test_edges_produce_same_components_as_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(25)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        for centre in centres * 8 + centres[:1] * 250
    }
    signed = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, cell_size).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, find_close_pairs(signed, distance)
    )


def test_clustering_handles_edge_case_rows(spark):
    clustered_rows = cluster_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    ]
    assert_same_rows(actual, reference_duplicate_groups(edge_case_rows()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {
        (component_id, fingerprint)
        for _, fingerprint, component_id in reference_duplicate_groups(edge_case_rows())
    }
    assert_same_rows(
        [
            (row.doc_id, reference_fingerprint(row.text))
            for row in deduplicated_df.collect()
        ],
        expected,
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
