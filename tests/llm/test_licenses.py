from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    split_normalized_words,
    generate_text,
    word_ngrams,
    read_table_rows,
    add_conflicting_columns,
)
from vouchline.llm.license_notices import BASE_PHRASES, NOTICES, Notice
from vouchline.llm.licenses import inverse_document_frequencies, scan_licenses
from vouchline.llm.queries import license_mentions


def reference_phrase_positions(text):
    words = split_normalized_words(text)
    return sorted(
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def test_sample_data_matches_reference(spark, sample_dir):
    actual_by_id = {
        row.doc_id: row for row in license_mentions(spark, sample_dir).collect()
    }
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert len(actual_by_id) == len(rows)
    notice_labels = {
        "MIT License": "mit",
        "Apache License": "apache-2.0",
        "BY-NC": "cc-by-nc",
        "version 3": "gpl-3.0",
    }
    for doc_id, text in rows:
        starts = [start for start, _ in reference_phrase_positions(text)]
        base_labels = {label for _, label in reference_phrase_positions(text)}
        all_labels = base_labels | {
            label for phrase, label in notice_labels.items() if phrase in text
        }
        assert actual_by_id[doc_id][1:] == (
            *(
                len(split_normalized_words(text)),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
            ),
            *(
                ",".join(sorted(base_labels)),
                ",".join(sorted(all_labels)),
                float(bool(all_labels)),
            ),
        )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    edited_notice = "Permission is hereby granted, entirely free of charge, to anyone obtaining a copy of this work"
    cases = [
        (notice.wording.upper().replace(" ", "\n * "), notice.label)
        for notice in NOTICES
    ]
    cases += [
        (edited_notice, "mit"),
        (edited_notice.replace("free of", "for a"), None),
        ("license version apache 2.0", None),
    ]
    cases += [
        ("Licensed under the Apache License, Version 1.1", None),
        ("mit der License", None),
    ]
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 7)} {text} {generate_text(n, 5)}")
            for n, (text, _) in enumerate(cases)
        ],
    )
    for doc_id, _, matches in scan_licenses(docs).collect():
        text, label = cases[doc_id]
        notice_matches = [
            match for match in matches if match.label == label and not match.is_base
        ]
        if label is None:
            assert matches == [], text
        elif text == edited_notice:
            assert len(notice_matches) == 1 and 0.6 <= notice_matches[0].score < 1
        else:
            assert (7, 1.0) in [
                (match.start, match.score) for match in notice_matches
            ], text


def test_idf_counts_documents_not_occurrences(spark):
    docs = create_documents_df(spark, [(1, "the the the"), (2, "The rare"), (3, None)])
    idf = inverse_document_frequencies(docs, frozenset([b"the", b"rare", b"unseen"]))
    assert idf == pytest.approx(
        {b"the": 1.2877, b"rare": 1.6931, b"unseen": 2.3863}, abs=1e-4
    )


ADJACENT_PHRASE_ROWS = [
    (50, "CC-BY cc_by cc cc by by; all rights\nreserved"),
    (51, "cc byé general public"),
    (52, "by cc"),
]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + ADJACENT_PHRASE_ROWS * 2, []], ids=["odd", "empty"]
)
def test_edge_case_rows_match_reference(spark, rows):
    actual = scan_licenses(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, *(match[:2] for match in row.matches))
            for row in actual
        ],
        [
            (
                doc_id,
                len(split_normalized_words(text)),
                *reference_phrase_positions(text),
            )
            for doc_id, text, *_ in rows
        ],
    )


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_documents_df(spark, []),
            [Notice("own", "some wording", ("other words",))],
        )
