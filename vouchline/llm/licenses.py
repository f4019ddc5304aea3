"""Scan documents for licence notices with a positional index of rare words.

The first pass computes the document frequency of each word in the notices. Each notice is then indexed by
its words with the highest inverse document frequency (IDF): just enough that every match must contain at
least one. The second pass looks up a document's rare words, aligns their postings by relative position,
and accepts a candidate if its IDF-weighted score reaches the threshold and its key phrases match exactly.

Only the counts for words in the notices are shuffled and collected.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.llm.batches import map_text_batches
from vouchline.llm.license_notices import BASE_PHRASES, NOTICES, Notice

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_RESULT_SCHEMA = "n_words long, matches array<struct<start long, label string, is_base boolean, score double>>"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and licence ``matches``, sorted by start and then label.

    Each match has an estimated ``start`` word position, a ``label``, an ``is_base`` flag and a ``score``:
    the IDF-weighted fraction of the notice's words found within ``slack`` words of their expected position.
    Base phrases must match exactly. Tokenization splits on ASCII non-alphanumerics and lowercases only A-Z.

    Null or empty text has no words and no matches. IDs may be null, duplicate rows are counted and
    returned separately, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    base_notices = [
        Notice(label, phrase, (phrase,)) for phrase, label in base_phrases.items()
    ]
    vocabulary = frozenset(
        word for notice in (*base_notices, *notices) for word in _words(notice.wording)
    )
    idf = inverse_document_frequencies(docs, vocabulary)
    templates = [
        _Template.of(notice, idf, is_base=True, slack=0) for notice in base_notices
    ]
    templates += [
        _Template.of(notice, idf, is_base=False, slack=slack) for notice in notices
    ]
    index = _RareWordIndex(templates, min_score)
    return map_text_batches(
        docs, ["doc_id"], _RESULT_SCHEMA, lambda texts: map(index.scan, texts)
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all documents."""
    doc_words = map_text_batches(
        docs,
        [],
        "words array<binary>",
        lambda texts: [([*vocabulary.intersection(_words(t))],) for t in texts],
    )
    # Append an empty sentinel word to each document; its count is the total number of documents.
    exploded = doc_words.select(
        F.explode(F.array_append("words", F.lit(b""))).alias("word")
    )
    counts = {
        bytes(word): count for word, count in exploded.groupBy("word").count().collect()
    }
    return {
        word: 1 + math.log((1 + counts.get(b"", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


@dataclass(frozen=True)
class _Template:
    label: str
    is_base: bool
    slack: int
    words: list[bytes]
    weights: list[float]
    key_phrases: list[tuple[int, list[bytes]]]

    @classmethod
    def of(
        cls, notice: Notice, idf: Mapping[bytes, float], is_base: bool, slack: int
    ) -> _Template:
        words, phrases = _words(notice.wording), []
        for phrase in map(_words, notice.key_phrases):
            offsets = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            if not offsets:
                raise ValueError(
                    f"a key phrase of {notice.label} is not part of its wording"
                )
            phrases.append((offsets[0], phrase))
        total_idf = sum(idf[word] for word in words)
        return cls(
            notice.label,
            is_base,
            slack,
            words,
            [idf[word] / total_idf for word in words],
            phrases,
        )

    def rarest_offsets(self, min_score: float) -> Iterator[int]:
        """Yield word offsets by descending weight until the remaining weight is below ``min_score``."""
        remaining_weight = 1.0
        for offset in sorted(
            range(len(self.words)), key=lambda offset: -self.weights[offset]
        ):
            yield offset
            remaining_weight -= self.weights[offset]
            if round(remaining_weight, 9) < min_score:
                return

    def score(
        self, word_positions: Mapping[bytes, list[int]], start: int, slack: int
    ) -> float:
        """Sum the weights of template words found within ``slack`` of their expected position."""
        total = 0.0
        for expected_pos, (word, weight) in enumerate(
            zip(self.words, self.weights), start
        ):
            positions = word_positions.get(word, ())
            idx = bisect_left(positions, expected_pos - slack)
            if idx < len(positions) and positions[idx] <= expected_pos + slack:
                total += weight
        return round(total, 9)

    def has_key_phrases(self, words: list[bytes], start: int) -> bool:
        def occurs_near(phrase: list[bytes], expected_pos: int) -> bool:
            positions = range(
                max(expected_pos - self.slack, 0), expected_pos + self.slack + 1
            )
            return any(words[pos : pos + len(phrase)] == phrase for pos in positions)

        return all(
            occurs_near(phrase, start + offset) for offset, phrase in self.key_phrases
        )


class _RareWordIndex:
    """Inverted index from each template's rarest words to (template index, word offset) postings."""

    def __init__(self, templates: list[_Template], min_score: float):
        self._templates = templates
        self._min_score = min_score
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for template_idx, template in enumerate(templates):
            for offset in template.rarest_offsets(
                1.0 if template.is_base else min_score
            ):
                self._postings[template.words[offset]].append((template_idx, offset))
        self._rare = frozenset(self._postings)
        self._vocabulary = frozenset(
            word for template in templates for word in template.words
        )

    def scan(self, text: str) -> tuple[int, list[tuple[int, str, bool, float]]]:
        words = _words(text)
        rare_words = self._rare.intersection(words)
        word_positions = defaultdict(list)
        candidate_starts = defaultdict(set)
        for pos, word in enumerate(words) if rare_words else ():
            if word in self._vocabulary:
                word_positions[word].append(pos)
        for word in rare_words:
            for template_idx, offset in self._postings[word]:
                candidate_starts[template_idx].update(
                    pos - offset for pos in word_positions[word]
                )
        matches = [
            match
            for template_idx, starts in candidate_starts.items()
            for match in self._verify(
                self._templates[template_idx], sorted(starts), words, word_positions
            )
        ]
        return len(words), sorted(matches)

    def _verify(
        self,
        template: _Template,
        starts: list[int],
        words: list[bytes],
        word_positions: Mapping[bytes, list[int]],
    ) -> Iterator[tuple[int, str, bool, float]]:
        """Cluster valid starts with overlapping slack windows and yield the best match in each cluster."""
        clusters: list[list[tuple[float, float, int]]] = []
        for start in starts:
            score = template.score(word_positions, start, template.slack)
            if score >= self._min_score and template.has_key_phrases(words, start):
                if not clusters or start - clusters[-1][0][2] > 2 * template.slack:
                    clusters.append([])
                clusters[-1].append(
                    (score, template.score(word_positions, start, 0), start)
                )
        for score, _, start in map(max, clusters):
            yield max(start, 0), template.label, template.is_base, score


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()
