"""End-to-end tests for the corpus pipeline. The email address used here is fictitious."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from vouchline.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from vouchline.sources.scratch import materialize

LONG_TEXT = generate_text("original", 3000)
INJECTED_ROWS = [
    (100, LONG_TEXT),
    (101, f"{LONG_TEXT} postscript"),
    (
        102,
        f"{generate_text('leak', 30)} {generate_text('item', 12)} {generate_text('after', 30)}",
    ),
    (103, f"{generate_text('private', 30)} write to someone@mail.test"),
    (104, " ".join(f"{word}###" for word in generate_text("junk", 40).split())),
    *((200 + n, generate_text(n, 40)) for n in range(20)),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, generate_text("item", 12))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_processes_edge_case_rows(spark, folder):
    docs = add_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), *INJECTED_ROWS])
    )
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(folder)))
        assert output_df.dtypes == input_dtypes
        dropped_ids[name] = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs = output_df
    assert_same_rows(
        dropped_ids["quality"],
        [(doc_id,) for doc_id in (0, 1, 2, 3, 4, 6, 7, None, 104)],
    )
    assert (
        {9, 20, None, 101}
        <= {row.doc_id for row in dropped_ids["near_duplicates"].collect()}
        <= {9, 10, 20, None, 101}
    )
    assert_same_rows(dropped_ids["decontamination"], [(102,)])
    assert dropped_ids["personal_data"].isEmpty()

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(folder)).collect()
    assert_same_rows(
        [(row.doc_id,) for row in chunks if row.piece == 0], docs.select("doc_id")
    )
    (token_ids,) = (
        np.frombuffer(row.ids, "<u4") for row in chunks if row.doc_id == 103
    )
    decoded_text = Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    ).decode(token_ids[:-1])
    # "write" and "to" occur in no other document, so they uniquely identify the address and are redacted too.
    assert (
        decoded_text.endswith(" [REDACTED] [REDACTED] [EMAIL]")
        and len(decoded_text.split()) == 33
    )


@pytest.mark.parametrize(
    "rows, kept",
    [(INJECTED_ROWS, {100, 103, *range(200, 220)}), ([], set())],
    ids=["some", "none"],
)
def test_run_keeps_expected_documents(spark, folder, rows, kept):
    create_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(folder)).collect()
    } == kept
