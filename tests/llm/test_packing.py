from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.encoding import Encoder, load_encoder
from vouchline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    packing_order,
    pack_by_sum_of_squares,
)
from vouchline.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)

FRAGMENTS = [
    *"at   \n\t\u00a0\u3000\x1c\x85.'1é语😀",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        token_bytes = encode_to_bytes(tokenizer, text) + bytes(4)
        ends = range(len(token_bytes) // 4, 0, -capacity)[::-1]
        for chunk_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_bytes[
                4 * start : 4 * end
            ]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = load_encoder(resolve_tokenizer_path(PACKING_TOKENIZER)).encode(texts)
    assert encoded == [encode_to_bytes(tokenizer, text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Words END here, don't they?"
    assert Encoder(path).encode([text]) == [
        encode_to_bytes(Tokenizer.from_file(path), text)
    ]


def test_each_chunk_placement_minimizes_sum_of_squares():
    capacity = 20
    lengths = random.Random(0).choices(range(1, 21), k=400)
    gaps = []

    def compute_placement_cost(sequence_id, length):
        new_gaps = [
            gap - length * (index == sequence_id)
            for index, gap in enumerate([*gaps, capacity])
        ]
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, (sequence_id, offset) in zip(
        lengths, pack_by_sum_of_squares(np.array(lengths), capacity)
    ):
        candidates = [
            index for index, gap in enumerate([*gaps, capacity]) if gap >= length
        ]
        if len(gaps) * capacity >= sum(lengths):
            candidates = candidates[:-1] or candidates
        assert sequence_id in candidates
        assert compute_placement_cost(sequence_id, length) == min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        gaps += [capacity] * int(sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_medium_chunks_pack_efficiently_without_small_chunks():
    lengths = np.random.default_rng(0).integers(300, 900, 20_000)
    n_sequences = (
        pack_by_sum_of_squares(lengths[packing_order(lengths, 2048)], 2048)[:, 0].max()
        + 1
    )
    assert n_sequences <= 1.01 * lengths.sum() / 2048


def test_sample_data_packs_efficiently(spark, sample_dir, tokenizer):
    rows = packed_sequences(spark, sample_dir).collect()
    expected = reference_chunks(
        tokenizer, read_table_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk, zlib.crc32(token_bytes)) for *chunk, token_bytes in expected],
    )
    assert count_gapless_sequences(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, rows):
    chunks = chunk_documents(
        add_conflicting_columns(create_documents_df(spark, rows)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        capacity=128,
    )
    packed_df = pack_chunks(
        chunks.selectExpr("*", "'old' AS offset", "0 AS shard"), 128, shard_pieces=200
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(packed_rows, 128) == len(sequences)
    assert_same_rows(
        [
            (
                *row[:4],
                bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
            )
            for row in packed_rows
        ],
        reference_chunks(tokenizer, rows, 128),
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 50) AS length"
    )
    assert_same_rows(
        pack_chunks(chunks, 50, 200), pack_chunks(chunks.repartition(5), 50, 200)
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    chunks = spark.range(1000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "5 AS length"
    )
    packed_rows = pack_chunks(chunks, 50, shard_pieces=250).collect()
    assert len(packed_rows) == 1000 and count_gapless_sequences(packed_rows, 50) <= 104
    assert max(Counter(row.sequence_id % 4 for row in packed_rows).values()) < 400
