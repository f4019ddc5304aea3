from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm import token_counts, word_memo
from vouchline.llm.queries import (
    COUNTING_MODEL,
    document_tokens,
    resolve_tokenizer_path,
)
from vouchline.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)

FRAGMENTS = [
    *"aeinrst ▁\n\r\t.-=1é语😀\x00",
    "the",
    "tion",
    "ing",
    " " * 9,
    "-" * 9,
    "<s>",
    "</s>",
    "<0x41>",
    "<unk>",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(COUNTING_MODEL))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(resolve_tokenizer_path(COUNTING_MODEL))


def reference_prefix_counts(model, text):
    return [len(model.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=30)
)
def test_prefix_counts_match_sentencepiece(model, counter, text):
    assert counter.prefix_counts([text])[0].tolist() == reference_prefix_counts(
        model, text
    )


def test_cache_eviction_does_not_change_counts(model, counter, sample_dir, monkeypatch):
    monkeypatch.setattr(word_memo, "REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(token_counts, "_REMEMBERED_PAIRS", 5)
    for text in [
        text[:100] for (text,) in read_table_rows(sample_dir, "documents", "text")[:30]
    ]:
        assert counter.prefix_counts([text])[0].tolist() == reference_prefix_counts(
            model, text
        )


def test_very_long_words_take_linear_time(model, counter):
    texts = ["ab" * 300_000, "ac" * 300_000]
    assert [counts[-1] for counts in counter.prefix_counts(texts)] == [
        len(model.encode(text)) for text in texts
    ]


def test_sample_matches_reference(spark, sample_dir, model):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    actual = document_tokens(spark, sample_dir).collect()
    counts = {doc_id: len(model.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    over_limit_docs = [
        (texts[row.doc_id], row.chars_within_limit) for row in actual if row.over_limit
    ]
    assert over_limit_docs
    for text, cutoff in over_limit_docs:
        assert (
            len(model.encode(text[:cutoff]))
            <= 4096
            < len(model.encode(text[: cutoff + 1]))
        )


def test_prefix_lookups_by_length_and_token_budget(spark, model):
    text = "Unquestionably international"
    counts = reference_prefix_counts(model, text)
    assert counts != sorted(counts)
    prefix_tokens_col = F.col("prefix_tokens")
    result_df = prefix_token_counts(
        create_documents_df(spark, [(1, text)]), resolve_tokenizer_path(COUNTING_MODEL)
    ).select(
        F.array(
            *(tokens_in_prefix(prefix_tokens_col, chars) for chars in (-1, 0, 9, 500))
        ),
        F.array(
            *(
                longest_prefix_within(prefix_tokens_col, budget)
                for budget in range(-1, 7)
            )
        ),
    )
    expected_lengths = [
        max((end for end, n in enumerate(counts) if n <= budget), default=None)
        for budget in range(-1, 7)
    ]
    assert list(result_df.first()) == [[0, 0, counts[9], counts[-1]], expected_lengths]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, model, rows):
    counts_df = prefix_token_counts(
        add_conflicting_columns(create_documents_df(spark, rows)),
        resolve_tokenizer_path(COUNTING_MODEL),
    )
    texts = [(row[0], row[1] or "") for row in rows]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", F.size("prefix_tokens")),
        [
            (doc_id, len(text.encode()), len(model.encode(text)), len(text) + 1)
            for doc_id, text in texts
        ],
    )
