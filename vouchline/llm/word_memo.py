"""Cache per-word tokenizer results to avoid recomputing them for repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cache size limit per Python worker. It bounds memory and does not affect results.
REMEMBERED_BYTES = 48 << 20


class WordCache:
    """Splits texts into words and concatenates the packed int32 values that ``compute`` returns for each word.

    ``find_boundaries`` takes UTF-8 bytes and returns whether a word boundary lies between each adjacent pair.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], list[bytes]],
    ):
        self._cuts = find_boundaries
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._packed = pa.array([], pa.large_binary())

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """Return one array per text with the values of all its words, in order."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        _, offsets, packed = (
            self._recall(words.dictionary).take(words.indices).buffers()
        )
        text_ends = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(starts, text_offsets[1:])]
            // 4
        )
        return np.split(np.frombuffer(packed, "<i4"), text_ends)[:-1]

    def _recall(self, distinct: pa.Array) -> pa.Array:
        batch_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._packed = pa.concat_arrays(
            [
                self._packed,
                pa.array(self._compute(misses.to_pylist()), pa.large_binary()),
            ]
        )
        self._words = pa.concat_arrays([self._words, misses])
        results = self._packed.take(cache_indices)
        if self._words.nbytes + self._packed.nbytes > REMEMBERED_BYTES:
            self._words, self._packed = distinct, results
        return results
