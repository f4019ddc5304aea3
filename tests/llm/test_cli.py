from __future__ import annotations

import inspect

import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import create_documents_df, generate_text
from vouchline.llm.cli import _build_parser, main
from vouchline.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path

COMMANDS = [
    *"extract quality dedup cut-repeats sanitize licenses".split(),
    "filter-urls --entries list",
]
COMMANDS += [
    "decontaminate --benchmark items",
    "count-tokens --model-path model",
    "pack --tokenizer-path model",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_options_match_operator_signature(command):
    options = vars(_build_parser().parse_args([*command.split(), "input", "output"]))
    operator, table, _ = (options.pop(name) for name in ("operator", "input", "output"))
    inspect.signature(operator).bind(table, **options)


def test_commands_can_be_chained_and_do_not_overwrite_output(spark, tmp_path):
    raw_path, items_path, clean_path, packed_path = (
        str(tmp_path / name) for name in ("raw", "items", "clean", "packed")
    )
    create_documents_df(
        spark, [(n, generate_text(n, 30)) for n in range(4)]
    ).write.parquet(raw_path)
    create_documents_df(spark, [(1, generate_text(2, 12))]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(items_path)
    main(["decontaminate", raw_path, clean_path, "--benchmark", items_path])
    main(
        [
            "pack",
            clean_path,
            packed_path,
            "--tokenizer-path",
            resolve_tokenizer_path(PACKING_TOKENIZER),
        ]
    )
    assert [
        sorted(row.doc_ids) for row in spark.read.parquet(packed_path).collect()
    ] == [[0, 1, 3]]
    with pytest.raises(AnalysisException, match="already exists"):
        main(["cut-repeats", clean_path, raw_path])
