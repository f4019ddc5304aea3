"""Exact token counts for every prefix of a text, using dynamic programming over a BPE vocabulary.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces. Each prefix therefore has one possible last piece: the one
compatible with the last piece of the prefix before it. Its count is that shorter prefix's count plus one.

The counts are stored as an array, so truncation and token budget queries can use built-in Spark
functions without tokenizing again.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from operator import sub

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vouchline.llm.batches import map_text_batches, to_valid_utf8
from vouchline.llm.word_memo import WordCache

SPACE_MARK = "▁"
# Sample text used to validate the computed counts against a model before it is used.
_PROBE_TEXT = "Ａ ﬁne  day,\tisn't it?\nUnbelievably éasy: 12345 reinterpretations "
# Cache size limits. They bound time and memory and do not affect the counts.
_REMEMBERED_PAIRS, _SHARED_ROWS = 400_000, 32


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and the ``prefix_tokens`` array.

    ``prefix_tokens[i]`` is the number of tokens in the first ``i`` code points, encoded in isolation
    without BOS or EOS tokens. ``model_path`` must be a SentencePiece BPE model with byte fallback that
    every executor can read. A null text is treated as empty and yields ``[0]``. Rows are independent, so
    ids may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    _get_prefix_counter(model_path)

    def count_tokens(texts: list[str]) -> list[tuple[int, np.ndarray]]:
        return [
            (counts[-1], counts)
            for counts in _get_prefix_counter(model_path).prefix_counts(texts)
        ]

    n_bytes = F.octet_length(to_valid_utf8()).cast("long").alias("n_bytes")
    return map_text_batches(
        docs,
        ["doc_id", n_bytes],
        "n_tokens long, prefix_tokens array<int>",
        count_tokens,
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter."""
    return prefix_tokens[
        F.greatest(F.least(F.lit(n_chars), F.size(prefix_tokens) - 1), F.lit(0))
    ]


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the longest prefix length, in code points, within a token budget; null for a negative budget.

    Counts are not monotonic, since an extra character can complete a piece, so every prefix is considered.
    """
    valid_lengths = F.transform(
        prefix_tokens, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
    )
    whole_text_fits = F.element_at(prefix_tokens, -1) <= budget
    return F.when(whole_text_fits, F.size(prefix_tokens) - 1).otherwise(
        F.array_max(valid_lengths)
    )


class PrefixCounter:
    """Computes prefix token counts word by word, splitting at boundaries that no piece can span."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        self._lead = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self._encode = model.encode
        self._line_end = model.encode("\n")
        self._ids = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in range(len(model))
            if not (
                model.is_byte(i)
                or model.is_control(i)
                or model.is_unknown(i)
                or model.is_unused(i)
            )
        }
        # Map every suffix of a piece to its id, or to -1 if the suffix is not itself a piece.
        self._endings = {
            piece[start:]: -1 for piece in self._ids for start in range(len(piece))
        } | self._ids
        self._may_follow: dict[int, bool] = {}
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            self._never_joined[list(piece[:-1]), list(piece[1:])] = False
        self._memo = WordCache(
            lambda data: self._never_joined[data[:-1], data[1:]], self._steps
        )

        expected = [
            len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
        ]
        is_supported = model.is_byte(self._line_end[-1]) and not any(
            "\n" in piece for piece in self._ids
        )
        if (
            not is_supported
            or self.prefix_counts([_PROBE_TEXT])[0].tolist() != expected
        ):
            raise ValueError(
                f"{model_path} must be a BPE model with byte fallback that keeps text as it is"
            )

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, return the token count of ``text[:i]`` for every ``i`` from 0 to its length."""
        counts = []
        for deltas in self._memo.numbers(
            [self._lead + text.replace(SPACE_MARK, " ") for text in texts]
        ):
            counts.append(
                np.append(np.int32(0), deltas.cumsum(dtype=np.int32)[len(self._lead) :])
            )
        return counts

    def _steps(self, words: list[str]) -> list[bytes]:
        """Compute each word's per-character count deltas. Sorting lets words reuse DP rows for common prefixes."""
        deltas, cached_prefix = {}, ""
        counts, last_pieces = [0], [""]
        for word in sorted(words):
            while not word.startswith(cached_prefix):
                cached_prefix = cached_prefix[:-1]
            del counts[len(cached_prefix) + 1 :], last_pieces[len(cached_prefix) + 1 :]
            for end in range(len(cached_prefix) + 1, len(word) + 1):
                piece = self._last_piece(word, end, last_pieces)
                counts.append(
                    counts[-len(piece)] + 1
                    if piece
                    else counts[-1] + len(word[end - 1].encode())
                )
                last_pieces.append(piece)
            deltas[word], cached_prefix = (
                array("i", map(sub, counts[1:], counts)).tobytes(),
                word[:_SHARED_ROWS],
            )
        return [deltas[word] for word in words]

    def _last_piece(self, word: str, end: int, last_pieces: list[str]) -> str:
        """Return the last piece of ``word[:end]``, or an empty string if its last character uses byte fallback."""
        for start in range(end - 1, -1, -1):
            piece_id = self._endings.get(piece := word[start:end])
            if piece_id is None:
                break
            if piece_id >= 0:
                pair_key = self._ids.get(last_pieces[start], -1) << 24 | piece_id
                is_compatible = self._may_follow.get(pair_key)
                if (
                    is_compatible
                    or is_compatible is None
                    and self._learn(pair_key, last_pieces[start], piece)
                ):
                    return piece
        return ""

    def _learn(self, pair_key: int, previous: str, piece: str) -> bool:
        """Check and cache whether two pieces encode unchanged. A leading newline avoids a dummy space before them."""
        if len(self._may_follow) > _REMEMBERED_PAIRS:
            self._may_follow.clear()
        piece_ids = [self._ids[part] for part in (previous, piece) if part]
        is_compatible = self._may_follow[pair_key] = (
            self._encode(f"\n{previous}{piece}") == self._line_end + piece_ids
        )
        return is_compatible


@lru_cache(maxsize=1)
def _get_prefix_counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)
