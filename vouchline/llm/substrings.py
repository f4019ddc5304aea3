"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each document is split into blocks of half a window, so any repeated window contains a full block of
its earlier occurrence. The algorithm has three steps:

1. Index the blocks and probe the index with the rolling hash of every block-length word n-gram.
2. Extend each hit left and right to all the windows it could anchor. A digest of each window confirms
   the match and identifies its earliest document, so occurrences are never compared pairwise.
3. Merge overlapping or adjacent confirmed windows into maximal repeats and remove them.

Documents are partitioned once into shards of a few megabytes (the ``slab`` column), and hashes into
buckets. A shard sends each bucket one packed, deduplicated row, so even a passage found in a third of
the corpus adds at most two entries per shard to a bucket. Spark groups the rows, and nothing is
broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vouchline.llm.batches import add_package_to_worker_path, to_valid_utf8
from vouchline.llm.corpus import text_or_empty
from vouchline.operators.frames import alias_columns
from vouchline.session import get_shuffle_partitions
from vouchline.sources.scratch import materialize

MIN_SHARD_BYTES = 4 << 20
# Minimum amount of text that one packed row should represent: about ten words.
_ROW_TEXT_BYTES = 64
# Per-document overhead, so that empty documents also count toward the shard size.
_EMPTY_ROW_BYTES = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A window's 128-bit digest: "route" selects the bucket, and "rest" identifies the window within it.
_DIGEST_DTYPE = np.dtype([("route", "<u4"), ("rest", "V12")])

_ROUTING_FIELDS = [("slab", pa.int32()), ("bucket", pa.int32())]
_PROBES_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("probes", pa.binary()), ("blocks", pa.binary())]
)
_WINDOWS_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("digests", pa.binary()), ("owners", pa.binary())]
)
_RESPONSES_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("about", pa.string()), ("answer", pa.binary())]
)
_REPEAT_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("earliest_doc_id", pa.int64())]
)
_RESULT_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "n_words", "n_removed")],
        ("repeats", pa.list_(_REPEAT_TYPE)),
        ("text", pa.string()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    slab_bytes: int | None = None,
    slabs_per_bucket: int = 2,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` (word
    ``start``, exclusive ``end`` and ``earliest_doc_id``) and the remaining words as ``text``, joined by
    single spaces. Words are split on ASCII whitespace, and windows are matched against the original input.

    A null text has no words. Rows with equal ids are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored, and empty input returns no rows.
    ``slab_bytes`` (the shard size) and ``slabs_per_bucket`` affect performance only. A task needs about
    25 times ``slab_bytes`` of memory; the default size comes from ``compute_shard_bytes``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    sharded_docs, n_shards = assign_shards(docs, slab_bytes, slabs_per_bucket)
    shards = sharded_docs.repartition("slab").groupBy("slab")
    search = _SubstringSearch(
        window, buckets=max(n_shards // slabs_per_bucket, get_shuffle_partitions(spark))
    )

    def apply_per_shard(
        func: Callable[..., pa.Table], schema: pa.Schema, responses: DataFrame
    ) -> DataFrame:
        cogrouped = shards.cogroup(responses.groupBy("slab"))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right), from_arrow_schema(schema)
        )

    def apply_per_bucket(
        func: Callable[[pa.Table], pa.Table], sent: DataFrame
    ) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(
            func, from_arrow_schema(_RESPONSES_SCHEMA)
        )

    probes = shards.applyInArrow(
        lambda table: search.index_and_probe(table), from_arrow_schema(_PROBES_SCHEMA)
    )
    # Both later steps reuse this shuffle output instead of matching the probes again.
    hits = apply_per_bucket(_match_probes, probes).repartition("slab")
    earliest = apply_per_bucket(
        _find_earliest_documents,
        apply_per_shard(search.extend_hits, _WINDOWS_SCHEMA, hits),
    )
    return apply_per_shard(
        search.cut_repeats, _RESULT_SCHEMA, hits.unionByName(earliest)
    )


def assign_shards(
    docs: DataFrame, slab_bytes: int | None, slabs_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return each ``doc_id`` and ``text`` with its shard id (``slab``), along with the number of shards.

    Rows are hashed by content so that task retries are deterministic. If duplicates of one row would
    overflow its shard, rows are hashed by position instead and materialized to keep the assignment stable.
    """
    row_bytes = F.octet_length(text_or_empty()) + _EMPTY_ROW_BYTES
    sizes = docs.groupBy(F.xxhash64("doc_id", "text")).agg(
        *alias_columns(total=F.sum(row_bytes), single=F.max(row_bytes))
    )
    text_bytes, max_duplicate_bytes = (
        n or 0 for n in sizes.selectExpr("sum(total)", "max(total - single)").first()
    )
    slab_bytes = slab_bytes or compute_shard_bytes(text_bytes, slabs_per_bucket)
    n_shards = max(
        math.ceil(text_bytes / slab_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8().cast("binary").alias("text")
    )

    def shard_by(*keys: Column | str) -> DataFrame:
        return texts.withColumn("slab", F.pmod(F.hash(*keys), F.lit(n_shards)))

    if max_duplicate_bytes > slab_bytes:
        return materialize(shard_by(F.monotonically_increasing_id())), n_shards
    return shard_by("doc_id", "text"), n_shards


def compute_shard_bytes(text_bytes: int, slabs_per_bucket: int = 2) -> int:
    """Return the smallest shard size with several words per packed row: 4 MB up to 0.5 TB, 57 MB at 100 TB.

    A bucket receives at most one row from each shard. At this size, even a passage that occurs in every
    shard adds only a fraction to its bucket's normal load.
    """
    return max(
        math.isqrt(_ROW_TEXT_BYTES * text_bytes // slabs_per_bucket), MIN_SHARD_BYTES
    )


class _Shard:
    """A shard's documents as one flat word sequence, sorted by id so that indices are the same in every step."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = [text.split() for text in docs["text"].to_pylist()]
        self.number = docs["slab"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.sizes = np.fromiter(map(len, words), np.int64)
        self.bounds = np.append(0, self.sizes.cumsum())
        self._hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        self.text = b" ".join(chain(*words, [b""]))
        self.offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" ")) + 1
        )
        self.owner = np.repeat(self.doc_ids.fill_null(0).to_numpy(), self.sizes)
        self.position = np.arange(self.bounds[-1]) - np.repeat(
            self.bounds[:-1], self.sizes
        )
        # Words remaining in the document at each index. Never positive for a null id, so no n-gram starts there.
        self.room = (
            np.repeat(self.sizes * self.doc_ids.is_valid().to_numpy(), self.sizes)
            - self.position
        )

    def rolling_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and polynomial hash of every ``width``-word n-gram within a document."""
        powers, inverses = (
            np.full(
                len(self._hashes), pow(_HASH_MULTIPLIER, sign, 1 << 64), np.uint64
            ).cumprod()
            for sign in (1, -1)
        )
        prefix_sums = np.append(np.uint64(0), (self._hashes * powers).cumsum())
        starts = np.flatnonzero(self.room >= width)
        return (
            starts,
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts],
        )


@dataclass(frozen=True)
class _CandidateWindows:
    """Candidate windows around a shard's hits. Distinct windows are sorted by bucket."""

    starts: np.ndarray
    distinct_no: np.ndarray
    buckets: np.ndarray
    digests: np.ndarray
    first_owners: np.ndarray


@dataclass(frozen=True)
class _SubstringSearch:
    """The per-shard steps of the substring search."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, docs: pa.Table) -> pa.Table:
        """Emit block and probe hashes per bucket. A probe that repeats within the shard is emitted twice."""
        shard = _Shard(docs)
        starts, hashes = shard.rolling_hashes(self.block)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        probes = np.repeat(unique_hashes, np.minimum(counts, 2))
        blocks = np.unique(hashes[shard.position[starts] % self.block == 0])
        bucket_ids = np.unique(self._bucket(unique_hashes >> 32))
        packed = [
            _serialize_buckets(
                arr.astype(np.uint32), self._bucket(arr >> 32), bucket_ids
            )
            for arr in (probes, blocks)
        ]
        return pa.table(
            [np.full(len(bucket_ids), shard.number), bucket_ids, *packed],
            _PROBES_SCHEMA,
        )

    def extend_hits(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit distinct candidate windows per bucket, each with its earliest document id in the shard."""
        shard = _Shard(docs)
        windows = self._windows_around_hits(shard, responses)
        bucket_ids = np.unique(windows.buckets)
        packed = [
            _serialize_buckets(arr, windows.buckets, bucket_ids)
            for arr in (windows.digests, windows.first_owners)
        ]
        return pa.table(
            [np.full(len(bucket_ids), shard.number), bucket_ids, *packed],
            _WINDOWS_SCHEMA,
        )

    def cut_repeats(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Merge windows that occur in an earlier document into spans, and return the documents without them."""
        shard = _Shard(docs)
        windows = self._windows_around_hits(shard, responses)
        earliest_ids = _decode_responses(responses, "earliest", np.int64)[
            windows.distinct_no
        ]
        is_repeat = earliest_ids < shard.owner[windows.starts]
        starts = windows.starts[is_repeat]
        earliest_ids = earliest_ids[is_repeat]
        doc_indices = np.searchsorted(shard.bounds, starts, side="right") - 1
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.window
        )

        repeats = [[] for _ in shard.sizes]
        for lo, hi in pairwise([*np.flatnonzero(is_span_start), len(starts)]):
            start, last_start = shard.position[starts[[lo, hi - 1]]]
            repeats[doc_indices[lo]].append(
                (start, last_start + self.window, earliest_ids[lo:hi].min())
            )
        texts = []
        for doc_start, size, spans in zip(shard.bounds, shard.sizes, repeats):
            offsets = shard.offsets[
                doc_start
                + np.array([0, *chain.from_iterable(span[:2] for span in spans), size])
            ]
            texts.append(
                b"".join(
                    shard.text[start:end] for start, end in offsets.reshape(-1, 2)
                )[:-1]
            )
        n_removed = [sum(end - start for start, end, _ in spans) for spans in repeats]
        return pa.table(
            [shard.doc_ids, shard.sizes, n_removed, repeats, texts], _RESULT_SCHEMA
        )

    def _windows_around_hits(
        self, shard: _Shard, responses: pa.Table
    ) -> _CandidateWindows:
        """Find windows with a hit in their first ``block`` words, where their first full block must start."""
        probe_starts, hashes = shard.rolling_hashes(self.block)
        hits = probe_starts[
            _is_in(
                hashes.astype(np.uint32),
                _decode_responses(responses, "hits", np.uint32),
            )
        ]
        hits_before = np.bincount(hits + 1, minlength=len(shard.room) + 1).cumsum()
        starts = np.flatnonzero(shard.room >= self.window)
        starts = starts[hits_before[starts + self.block] > hits_before[starts]]

        spans = map(
            slice,
            shard.offsets[starts].tolist(),
            shard.offsets[starts + self.window].tolist(),
        )
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, map(shard.text.__getitem__, spans))),
            _DIGEST_DTYPE,
        )
        codes = _factorize_digests(digests)
        first_idx = np.unique(codes, return_index=True)[1]
        buckets = self._bucket(digests["route"][first_idx])
        order = np.argsort(buckets, kind="stable")
        first_idx = first_idx[order]
        return _CandidateWindows(
            starts,
            np.argsort(order)[codes],
            buckets[order],
            digests["rest"][first_idx],
            shard.owner[starts[first_idx]],
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Map 32-bit hashes to bucket ids, preserving their sort order."""
        return (hashes.astype(np.uint64) * np.uint64(self.buckets) >> 32).astype(
            np.int32
        )


def _match_probes(sent: pa.Table) -> pa.Table:
    """Return each shard's probes that match an indexed block, excluding blocks that only match themselves."""
    probes, offsets = _from_binary_array(sent["probes"], np.uint32)
    sorted_probes = np.sort(probes)
    duplicates = sorted_probes[1:][sorted_probes[1:] == sorted_probes[:-1]]
    is_hit = _is_in(
        probes,
        np.intersect1d(duplicates, _from_binary_array(sent["blocks"], np.uint32)[0]),
    )
    return _build_responses(
        sent, "hits", probes[is_hit], np.append(0, is_hit.cumsum())[offsets]
    )


def _find_earliest_documents(sent: pa.Table) -> pa.Table:
    """Return the smallest document id across all shards for each window that a shard sent."""
    doc_ids, offsets = _from_binary_array(sent["owners"], np.int64)
    codes = _factorize_digests(
        _from_binary_array(sent["digests"], _DIGEST_DTYPE["rest"])[0]
    )
    earliest_ids = np.full(codes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest_ids, codes, doc_ids)
    return _build_responses(sent, "earliest", earliest_ids[codes], offsets)


def _build_responses(
    sent: pa.Table, response_type: str, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    columns = [
        sent["slab"],
        sent["bucket"],
        pa.repeat(response_type, sent.num_rows),
        _to_binary_array(values, offsets),
    ]
    return pa.table(columns, _RESPONSES_SCHEMA).filter(np.diff(offsets) > 0)


def _decode_responses(
    responses: pa.Table, response_type: str, dtype: type
) -> np.ndarray:
    payloads = responses.filter(pc.equal(responses["about"], response_type)).sort_by(
        "bucket"
    )["answer"]
    return _from_binary_array(payloads, dtype)[0]


def _serialize_buckets(
    values: np.ndarray, buckets: np.ndarray, unique_buckets: np.ndarray
) -> pa.Array:
    """Serialize ``values``, which must be sorted by bucket, into one binary element per ``unique_buckets`` entry."""
    return _to_binary_array(
        values, np.append(np.searchsorted(buckets, unique_buckets), len(values))
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary element."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary_array(
    column: pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of ``_to_binary_array``."""
    payloads = column.cast(pa.large_binary()).combine_chunks()
    payload_list = pa.LargeListArray.from_arrays([0, len(payloads)], payloads)
    values = np.frombuffer(
        pc.binary_join(payload_list, pa.scalar(b"", payloads.type))[0].as_py(), dtype
    )
    return values, np.append(
        0, pc.binary_length(payloads).to_numpy().cumsum() // values.itemsize
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Encode digests as integer codes, assigned in order of first occurrence."""
    digest_array = pa.Array.from_buffers(
        pa.binary(digests.itemsize), len(digests), [None, pa.py_buffer(digests)]
    )
    return digest_array.dictionary_encode().indices.to_numpy()
