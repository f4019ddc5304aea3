"""CLI that applies one corpus operator to a Parquet table and writes the full output to a new table."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vouchline.llm.decontamination import drop_contaminated
from vouchline.llm.licenses import scan_licenses
from vouchline.llm.main_text import extract_main_text
from vouchline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from vouchline.llm.privacy import sanitize
from vouchline.llm.quality import keep_good_documents
from vouchline.llm.simhash import drop_near_duplicates
from vouchline.llm.substrings import remove_repeated_passages
from vouchline.llm.token_counts import prefix_token_counts
from vouchline.llm.url_filters import filter_urls
from vouchline.operators.skew import estimated_bytes
from vouchline.session import build_session, scale_shuffle_partitions

_TABLE_OPTIONS = ("benchmark", "entries")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = build_session()
    tables = {
        name: _read_table(spark, options[name])
        for name in _TABLE_OPTIONS
        if name in options
    }
    operator(_read_table(spark, input_path), **options | tables).write.parquet(
        output_path
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    scale_shuffle_partitions(spark, estimated_bytes(df))
    return df


def _pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    return assemble_sequences(
        pack_chunks(chunk_documents(docs, tokenizer_path, capacity, end_id), capacity)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline.llm", description="Prepare a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        operator: Callable[..., DataFrame],
        help_text: str,
        *required: str,
        **defaults: object,
    ) -> None:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(operator=operator)
        command.add_argument("input", help="Parquet file or folder")
        command.add_argument("output", help="new folder for the result")
        for option in required:
            command.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar="PATH"
            )
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            command.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )

    add_command("extract", extract_main_text, "give each web page's article")
    add_command(
        "filter-urls",
        filter_urls,
        "mark the captures that dated list entries block",
        "entries",
    )
    add_command(
        "quality",
        keep_good_documents,
        "drop poor documents and those of poor hosts",
        host="source",
    )
    add_command(
        "dedup",
        drop_near_duplicates,
        "keep one of each group of near copies",
        shingle_words=3,
        max_distance=2,
    )
    add_command(
        "cut-repeats",
        remove_repeated_passages,
        "cut passages that an earlier document holds",
        window=50,
    )
    add_command(
        "decontaminate",
        drop_contaminated,
        "drop documents that hold benchmark passages",
        "benchmark",
    )
    add_command(
        "sanitize",
        sanitize,
        "mask identifiers and the words that give them away",
        length_column=None,
    )
    add_command(
        "licenses", scan_licenses, "locate and label licence notices", min_score=0.6
    )
    add_command(
        "count-tokens",
        prefix_token_counts,
        "count the tokens of every prefix",
        "model_path",
    )
    add_command(
        "pack",
        _pack_documents,
        "pack token ids into training sequences",
        "tokenizer_path",
        capacity=2048,
        end_id=0,
    )
    return parser
