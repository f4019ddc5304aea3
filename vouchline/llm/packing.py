"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each chunk is placed to
minimise the sum of N(g) squared. This keeps every gap size available, so later chunks can fit exactly.
Remaining gaps are filled at the end: the last chunks are placed longest first, and once there are enough
sequences to hold all tokens, a new one is opened only for a chunk that fits in no existing sequence.

The algorithm is sequential, so chunks are hash-partitioned into shards of bounded size, each with the
same length distribution, and the shards are packed in parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.llm.batches import add_package_to_worker_path, map_text_batches
from vouchline.llm.encoding import TOKEN_ID, load_encoder
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize

_CHUNKS_SCHEMA = "pieces array<struct<piece int, start long, length long, ids binary>>"
_LAST_RESORT, _NEVER = 1 << 28, 1 << 29


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids`` (32-bit little-endian).
    Only a document's first chunk may be short. Null or empty text produces one chunk of just ``eos_token_id``.
    Rows are independent, so IDs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows. Every executor must be able to read ``tokenizer_path``.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    eos_bytes = np.array([eos_token_id], TOKEN_ID).tobytes()

    def encode_and_chunk(texts: list[str]) -> list[tuple]:
        return [
            (_chunk_token_ids(ids + eos_bytes, capacity),)
            for ids in load_encoder(tokenizer_path).encode(texts)
        ]

    return map_text_batches(docs, ["doc_id"], _CHUNKS_SCHEMA, encode_and_chunk).select(
        "doc_id", F.inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    Existing columns with those two names are overwritten, and all others are preserved. Ties between
    placements go to the tightest fit. The result depends on ``doc_id``, ``piece`` and ``length``,
    not on input partitioning, unless rows are duplicates on all three.
    """
    add_package_to_worker_path(chunks.sparkSession)
    keyed_chunks = chunks.select(
        *alias_columns(
            piece_no=F.monotonically_increasing_id(),
            lot=F.xxhash64("doc_id", "piece", "length"),
        ),
        *alias_columns(length=F.col("length").cast("long"), row=F.struct("*")),
    )
    materialized = ScratchTable(keyed_chunks)
    num_shards = max(math.ceil(materialized.count / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("piece_no", "ascending")])
        lengths = shard["length"].fill_null(0).to_numpy()
        order = packing_order(lengths, capacity)
        sequence_idx, offset = pack_by_sum_of_squares(lengths[order], capacity).T
        sequence_id = sequence_idx * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "piece_no": shard["piece_no"].take(order),
                "sequence_id": sequence_id,
                "offset": offset,
            }
        )

    # Drop the payload before sharding so that shard size does not depend on row width.
    sharded = _assign_shards(materialized.rows.drop("row"), num_shards, shard_pieces)
    placements = sharded.groupBy("shard").applyInArrow(
        pack_shard, "piece_no long, sequence_id long, offset long"
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        materialized.rows.join(placements, "piece_no")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def packing_order(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the indices of randomly ordered chunks in the order they should be packed.

    Chunks longer than half the capacity go first, as no two can share a sequence. The rest stay unsorted
    to keep all gap sizes available, except for a final ``capacity`` chunks, which go longest first.
    """
    long_indices = np.flatnonzero(2 * lengths > capacity)
    short_indices = np.flatnonzero(2 * lengths <= capacity)
    tail = short_indices[:capacity]
    return np.concatenate(
        [
            long_indices,
            short_indices[capacity:],
            tail[np.argsort(-lengths[tail], kind="stable")],
        ]
    )


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack chunks in the given order and return the sequence index and offset of each."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must be from 1 to {capacity} tokens long")
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a sequence at each gap. Empty and full ones do not count.
    remove_cost = np.full(capacity + 1, _NEVER, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _NEVER
        ), 1 + 2 * count

    placements = []
    num_sequences = 0
    min_sequences = math.ceil(lengths.sum() / capacity)
    for length in lengths.tolist():
        if num_sequences == min_sequences:
            remove_cost[capacity] = _LAST_RESORT
        remaining_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = remaining_gap + length
        if gap == capacity:
            sequence_idx = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_idx = open_by_gap[gap].pop()
            update_costs(gap)
        if remaining_gap:
            open_by_gap[remaining_gap].append(sequence_idx)
            update_costs(remaining_gap)
        placements.append((sequence_idx, capacity - gap))
    return np.array(placements, np.int64).reshape(-1, 2)


def _assign_shards(chunks: DataFrame, num_shards: int, shard_pieces: int) -> DataFrame:
    """Assign a ``shard`` from the ``lot`` hash key. Rows with hot keys are hashed individually to avoid skew."""
    hot_keys = materialize(
        chunks.groupBy("lot").count().filter(F.col("count") > shard_pieces // 10)
    )
    shard_key = F.nvl2("count", F.xxhash64("piece_no"), F.col("lot"))
    return (
        join(chunks, hot_keys, "lot")
        .withColumn("shard", F.pmod(shard_key, F.lit(num_shards)))
        .drop("count")
    )


def _chunk_token_ids(ids: bytes, capacity: int) -> list[tuple[int, int, int, bytes]]:
    itemsize = TOKEN_ID.itemsize
    num_tokens = len(ids) // itemsize
    bounds = pairwise(
        [0, *range(num_tokens % capacity or capacity, num_tokens + 1, capacity)]
    )
    return [
        (i, start, end - start, ids[start * itemsize : end * itemsize])
        for i, (start, end) in enumerate(bounds)
    ]
