"""Near-duplicate detection with SimHash and an inverted index of positional bytes.

Two fingerprints within Hamming distance k share at least 8 - k of their 8 bytes. Fingerprints are
indexed by (position, byte), and pairs that co-occur in enough posting lists are verified exactly.

A global index would have only 2,048 posting lists, each a fixed fraction of the corpus, so the index
is built per bucket (the ``cell`` column): the fingerprints that match on four selected bytes. A few
such selections guarantee that every near-duplicate pair shares a bucket. Oversized buckets, such as
those from a large cluster of near-duplicates, are connected exactly without enumerating pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vouchline.llm.batches import map_text_batches
from vouchline.llm.corpus import to_keyed_rows, row_key
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.graph.components import connected_components
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize, materialize_result

HASH_SEED = 42
FINGERPRINT_BYTES = 8
BUCKET_KEY_BYTES = 4


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return one row per document with its ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The component
    id is the smallest document id in the component, and is null only if all its ids are null. Ties on id
    are broken by a hash of the text. Null and empty texts have fingerprint 0 and are clustered normally.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    ``max_bucket_size`` affects performance only.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "row_key")
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    def assign_components() -> DataFrame:
        edges = materialize(
            find_near_duplicate_edges(
                groups.select("fingerprint"), max_distance, max_bucket_size
            )
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        return join(components, groups, "fingerprint", "inner")

    members = materialize_result(assign_components)
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_leaders = join(members, leaders, "component", "inner").select(
        "fingerprint", "leader"
    )
    canonical = join(groups, member_leaders, "fingerprint").selectExpr(
        "fingerprint", "coalesce(leader, first) AS first"
    )
    return join(fingerprints, canonical, "fingerprint").selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "first.row_key.doc_id AS component_id",
        "row_key = first.row_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each cluster with all its columns, exactly once even if it is duplicated."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter("is_first")
        .groupBy("row_key")
        .agg((F.count("*") > 1).alias("is_repeated"))
    )
    key_table = ScratchTable(canonical_keys, counted=F.col("is_repeated"))
    keyed_rows = to_keyed_rows(docs)
    result = join(
        keyed_rows, key_table.rows.filter("NOT is_repeated"), "row_key", "semi"
    )
    if key_table.count:
        duplicates = join(
            keyed_rows, key_table.rows.filter("is_repeated"), "row_key", "semi"
        )
        deduplicated = duplicates.groupBy("row_key").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit SimHash over its word shingles, lowercasing ASCII letters only."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_batches(
        docs,
        ["doc_id", row_key()],
        "fingerprint long",
        lambda texts: [(_simhash(text, shingle_words),) for text in texts],
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) over distinct fingerprints with the same connectivity as all matching pairs."""
    if not 0 <= max_distance < FINGERPRINT_BYTES - BUCKET_KEY_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - BUCKET_KEY_BYTES - 1}"
        )
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in _bucket_key_positions(max_distance)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(masks)).alias("mask")
    ).selectExpr("fingerprint", "struct(mask, fingerprint & mask AS bytes) AS cell")
    bucket_sizes = bucketed.groupBy("cell").count().filter("count > 1")
    is_oversized = F.col("count") > max_bucket_size
    candidates = ScratchTable(
        join(bucketed, bucket_sizes, "cell", "inner"), counted=is_oversized
    )

    edges = [
        _find_pairs_by_count_filter(candidates.rows.filter(~is_oversized), max_distance)
    ]
    if candidates.count:
        oversized_members = (
            candidates.rows.filter(is_oversized).select("fingerprint").distinct()
        )
        edges.append(_find_edges_via_midpoints(oversized_members, max_distance))
    return union_all(edges).distinct()


def _find_pairs_by_count_filter(bucketed: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs in each bucket with enough matching positional bytes, then verify their Hamming distance."""
    postings = (
        bucketed.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BYTES - 1)))
        )
        .filter("shiftright(cell.mask, 8 * position) & 255 = 0")
        .selectExpr(
            "cell",
            "position",
            "shiftright(fingerprint, 8 * position) & 255 AS byte",
            "fingerprint",
        )
    )
    # Force a sort-merge join: Spark would size a broadcast by the stored fingerprints, not the much larger postings.
    matches = postings.withColumnRenamed("fingerprint", "src").join(
        postings.withColumnRenamed("fingerprint", "dst").hint("merge"),
        ["cell", "position", "byte"],
    )
    match_counts = matches.filter("src < dst").groupBy("cell", "src", "dst").count()
    candidates = match_counts.filter(
        BUCKET_KEY_BYTES + F.col("count") >= FINGERPRINT_BYTES - max_distance
    )
    return candidates.filter(F.expr("bit_count(src ^ dst)") <= max_distance).select(
        "src", "dst"
    )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints from oversized buckets in linear rather than quadratic time.

    Two near-duplicates share a midpoint within half the distance of each. Every fingerprint that reaches
    a midpoint is within ``max_distance`` of those nearest to it, so an edge to the smallest of these suffices.
    """
    near_radius = max_distance // 2
    far_radius = max_distance - max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(far_radius + 1)
        for bits in combinations(range(64), n)
    ]
    midpoints = fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(flip_masks)).alias("flip")
    ).selectExpr(
        "fingerprint AS dst",
        "fingerprint ^ flip AS midpoint",
        f"bit_count(flip) <= {near_radius} AS is_near",
    )
    # collect_list is bounded: at most len(flip_masks) fingerprints can reach one midpoint.
    neighborhoods = midpoints.groupBy("midpoint").agg(
        *alias_columns(src="min(if(is_near, dst, NULL))", ends="collect_list(dst)")
    )
    return neighborhoods.select("src", F.explode("ends").alias("dst")).filter(
        "src <> dst"
    )


def _bucket_key_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily select sets of byte positions so that one of them avoids any ``max_distance`` differing bytes."""
    uncovered = [
        set(diff) for diff in combinations(range(FINGERPRINT_BYTES), max_distance)
    ]
    selected = []
    while uncovered:
        candidates = combinations(range(FINGERPRINT_BYTES), BUCKET_KEY_BYTES)
        selected.append(
            max(
                candidates,
                key=lambda candidate: sum(
                    diff.isdisjoint(candidate) for diff in uncovered
                ),
            )
        )
        uncovered = [diff for diff in uncovered if not diff.isdisjoint(selected[-1])]
    return selected


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).view(np.int64))


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
