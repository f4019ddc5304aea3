"""Tests for PII detection and redaction. All names, addresses and numbers here are fictitious."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.identifiers import KINDS, find_identifiers
from vouchline.llm.privacy import (
    DisclosurePolicy,
    extract_entity_mentions,
    find_pii_spans,
    find_revealing_terms,
    sanitize,
)
from vouchline.llm.queries import personal_data
from vouchline.sources.scratch import materialize

FRAGMENTS = [
    *"a_%+-.@ ()0159é😀",
    "a@b.c",
    "1.2.3",
    ".255",
    ".256",
    "0000",
    "4111 1111 1111 1111",
    "+1 (555) 010",
]


def reference_identifiers(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        return (
            sum(extract_digits(value)[::-2])
            + sum(2 * d - 9 * (d > 4) for d in extract_digits(value)[-2::-2])
        ) % 10 == 0

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), rank, match.end())
        for rank, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(matches)]


def cooccurrence_rows():
    """Return rows where one name occurs only with an email address and another only in duplicate texts."""
    filler = [generate_text(n, 30, vocabulary=20) for n in range(200)]
    texts = [f"ask at the market today {text}" for text in filler[:190]]
    texts += [
        f"{text} ask Marlowe Zyxwick at m.z@mail.test today" for text in filler[190:194]
    ]
    texts += [f"Lonely wrote from 10.0.0.7 {filler[199]}"] * 3
    return list(enumerate(texts))


def greeting_rows():
    """Return rows that give the greeting "Dear" a high document frequency."""
    return [(300 + n, f"Dear {generate_text(n, 5, vocabulary=20)}") for n in range(40)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_identifiers(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "a@b", "+1 ("])
def test_long_repetitive_input_takes_linear_time(unit):
    assert find_identifiers(unit * 100_000 + " x a@b.c")[-1].value == "a@b.c"


def test_sample_data_matches_reference(spark, sample_dir):
    actual_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_dir).collect()
    }
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert len(actual_by_id) == len(rows)
    for doc_id, text in rows:
        base_spans = reference_identifiers(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        counts = [sum(span[0] == kind for span in base_spans) for kind in KINDS]
        assert list(actual_by_id[doc_id][1:6]) == [
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert (
            ",".join(
                span
                for span in actual_by_id[doc_id].spans.split(",")
                if not span.startswith("term")
            )
            == serialized_spans
        )
        assert base_spans or not actual_by_id[doc_id].spans


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    docs = create_documents_df(
        spark, [*cooccurrence_rows(), (500, "Zyxwick was seen elsewhere")]
    )
    terms = find_revealing_terms(
        docs, materialize(extract_entity_mentions(docs)), DisclosurePolicy()
    )
    n_docs = len(cooccurrence_rows()) + 1
    assert_same_rows(
        terms,
        [
            ("m.z@mail.test", "marlowe", 1.0, "mar*"),
            *(
                ("10.0.0.7", term, 1.0, "[REDACTED]")
                for term in ("lonely", "wrote", "from")
            ),
            (
                "m.z@mail.test",
                "zyxwick",
                math.log(n_docs * 4 / (4 * 5)) / math.log(n_docs / 4),
                "[REDACTED]",
            ),
        ],
    )


def test_sanitize_redacts_only_pii(spark):
    rows = [
        *edge_case_rows(),
        *cooccurrence_rows(),
        *[(None, "😀 +4111111111111111 or +1 555 010 9999@mail.test")] * 2,
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    replacements = {
        "Marlowe Zyxwick at m.z@mail.test": "mar* [REDACTED] at [EMAIL]",
        "Lonely wrote from 10.0.0.7": "[REDACTED] [REDACTED] [REDACTED] [IP]",
        "+4111111111111111 or +1 555 010 9999@mail.test": "+[CARD] [REDACTED] [PHONE]",
    }

    def build_expected_row(doc_id, text, lang, source, n_chars, *rest):
        for old, new in replacements.items():
            if old in (text or ""):
                text = text.replace(old, new)
                n_chars = len(text)
        return doc_id, text, lang, source, n_chars, *rest

    sanitized_df = sanitize(docs, length_column="n_chars")
    assert sanitized_df.dtypes == docs.dtypes
    assert_same_rows(sanitized_df, [build_expected_row(*row) for row in docs.collect()])


@pytest.mark.parametrize("other_uses", [0, 3])
def test_redacts_every_occurrence_of_term_in_document(spark, other_uses):
    filler = generate_text("between", 40, vocabulary=20)
    letter = f"😀 Dear MARLOWE, {filler} ask Marlowe at m.z@mail.test {filler} Marlowe's marlowes"
    unrelated = "Marlowe was seen elsewhere"
    other_rows = [(400 + n, "Dear marlowes") for n in range(other_uses)]
    docs = create_documents_df(
        spark,
        [
            *cooccurrence_rows(),
            *other_rows,
            (500, letter),
            (500, letter),
            (501, unrelated),
        ],
    )
    redacted = f"😀 Dear [REDACTED], {filler} ask [REDACTED] at [EMAIL] {filler} [REDACTED]'s marlowes"
    if not other_uses:
        # With no other uses, these two words occur only with the email address, so they also reveal it.
        redacted = redacted.replace("Dear", "[REDACTED]").replace(
            "marlowes", "[REDACTED]"
        )
    sanitized_df = sanitize(docs, DisclosurePolicy(stem_letters=4)).filter(
        "doc_id >= 500"
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        [(500, redacted), (500, redacted), (501, unrelated)],
    )


def test_redacts_revealing_term_far_from_entity(spark):
    filler = generate_text("between", 40, vocabulary=20)
    docs = create_documents_df(
        spark,
        [
            *cooccurrence_rows(),
            (500, f"Dear Marlowe, {filler} m.z@mail.test"),
            *greeting_rows(),
        ],
    )
    assert (
        sanitize(docs).filter("doc_id = 500").first().text
        == f"Dear mar*, {filler} [EMAIL]"
    )


def test_cooccurrence_counts_terms_at_any_distance_and_inside_entity(spark):
    letters = [
        (
            500 + n,
            f"Dear Quillon, {generate_text(n, 40, vocabulary=20)} quillon@post.example",
        )
        for n in range(3)
    ]
    docs = create_documents_df(
        spark,
        [
            *cooccurrence_rows(),
            *letters,
            (510, "ask quillon@post.example"),
            *greeting_rows(),
        ],
    )
    terms = find_revealing_terms(
        docs, materialize(extract_entity_mentions(docs)), DisclosurePolicy()
    )
    assert_same_rows(
        terms.filter("entity LIKE 'q%'"),
        [("quillon@post.example", "quillon", 1.0, "[REDACTED]")],
    )


def test_single_occurrence_entities_are_scored(spark):
    docs = create_documents_df(
        spark, [*cooccurrence_rows(), (500, "ask Quillon at 10.1.1.1 10.1.1.2 today")]
    )
    assert (
        sanitize(docs).filter("doc_id = 500").first().text
        == "ask [REDACTED] at [IP] [IP] today"
    )


def test_term_spans_match_brute_force_scoring(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    term_pattern = re.compile(r"[^\W\d_]{2,64}")
    terms_by_doc = [
        {term.lower() for term in term_pattern.findall(text or "")} for _, text in rows
    ]
    term_doc_freq = Counter(term for terms in terms_by_doc for term in terms)
    stem_doc_freq = Counter()
    docs_by_entity = defaultdict(set)
    for term, count in term_doc_freq.items():
        stem_doc_freq[term[:3]] = max(stem_doc_freq[term[:3]], count)
    for i, (_, text) in enumerate(rows):
        for identifier in find_identifiers(text or ""):
            docs_by_entity[identifier.value].add(i)

    def is_revealing(joint_count, term_count, entity_count):
        return (
            math.log(len(rows) * joint_count / (entity_count * term_count))
            / math.log(len(rows) / entity_count)
            >= 0.8
        )

    redactions_by_doc = defaultdict(dict)
    for doc_indices in docs_by_entity.values():
        stem_cooccurrences = Counter(
            stem for i in doc_indices for stem in {term[:3] for term in terms_by_doc[i]}
        )
        for term, count in Counter(
            term for i in doc_indices for term in terms_by_doc[i]
        ).items():
            if is_revealing(count, term_doc_freq[term], len(doc_indices)):
                redact_fully = len(term) <= 3 or is_revealing(
                    stem_cooccurrences[term[:3]],
                    stem_doc_freq[term[:3]],
                    len(doc_indices),
                )
                for i in doc_indices:
                    redactions_by_doc[i][term] = redact_fully or redactions_by_doc[
                        i
                    ].get(term, False)
    expected = []
    for i, redactions in redactions_by_doc.items():
        doc_id, text = rows[i]
        for _, start, end in reference_identifiers(text):
            text = text[:start] + " " * (end - start) + text[end:]
        for match in term_pattern.finditer(text):
            if (term := match[0].lower()) in redactions:
                expected.append(
                    (
                        doc_id,
                        *match.span(),
                        "[REDACTED]" if redactions[term] else f"{term[:3]}*",
                    )
                )
    spans = find_pii_spans(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert expected
    assert_same_rows(spans.filter("kind = 'term'").drop("kind"), expected)


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), *[(None, "a@b.c")] * 2], []], ids=["odd", "empty"]
)
def test_edge_case_rows_match_reference(spark, rows):
    actual = find_pii_spans(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, *(span[:3] for span in row.spans)) for row in actual],
        [(row[0], *reference_identifiers(row[1])) for row in rows],
    )
