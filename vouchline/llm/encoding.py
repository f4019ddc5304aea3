"""Encode texts with a ``tokenizers`` file, caching token ids so that each distinct word is encoded once."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from vouchline.llm.word_memo import WordCache

TOKEN_ID = np.dtype("<u4")
_WORDS_PER_CALL = 128


def _build_last_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [char.encode()[-1] for char in characters])


_LETTER = _build_last_byte_mask(string.ascii_letters)
_PUNCTUATION = _build_last_byte_mask(string.punctuation)
_MAY_END_WHITE_SPACE = _build_last_byte_mask(
    "".join(filter(str.isspace, map(chr, range(0x3001))))
)


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode`` without special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_words = _is_plain_byte_level(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = WordCache(_find_word_boundaries, self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids, packed as ``TOKEN_ID``. Texts containing an added token bypass the cache."""
        cacheable_texts = [
            (
                text
                if self._by_words and not any(map(text.__contains__, self._added))
                else ""
            )
            for text in texts
        ]
        cached_ids = self._memo.numbers(cacheable_texts)
        return [
            (ids if cacheable else self._ids(text)).tobytes()
            for text, cacheable, ids in zip(texts, cacheable_texts, cached_ids)
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, batching those that cannot merge when concatenated and splitting their ids by byte offset."""
        batchable_words = [
            word for word in words if word[0] in " \n" and not word[-1].isspace()
        ]
        ids_by_word = {}
        for batch_start in range(0, len(batchable_words), _WORDS_PER_CALL):
            batch = batchable_words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids("".join(batch))
            word_offsets = np.cumsum([0, *map(len, map(str.encode, batch))])
            packed_offsets = (
                np.searchsorted(
                    self._token_bytes[ids].cumsum(), word_offsets, side="right"
                )
                * TOKEN_ID.itemsize
            )
            packed_ids = ids.tobytes()
            ids_by_word.update(
                zip(
                    batch,
                    [
                        packed_ids[start:end]
                        for start, end in pairwise(packed_offsets.tolist())
                    ],
                )
            )
        return [ids_by_word.get(word) or self._ids(word).tobytes() for word in words]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        )


@lru_cache(maxsize=1)
def load_encoder(tokenizer_path: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a Python worker."""
    return Encoder(tokenizer_path)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where a byte-level tokenizer always splits: before whitespace runs and between a letter and punctuation."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_whitespace = ~_MAY_END_WHITE_SPACE[prev_bytes]
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_non_whitespace[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    return (
        is_non_whitespace & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
        | _LETTER[prev_bytes] & _PUNCTUATION[next_bytes]
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer encodes words independently, using one token character per byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            char.isspace()
            for token in config["added_tokens"]
            for char in token["content"]
        )
    )
