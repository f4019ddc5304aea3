"""CLI to ``run`` the full batch, ``refresh`` a stored report, run a single ``job`` or ``list`` the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from vouchline import jobs
from vouchline.plans.batch import run_batch
from vouchline.plans.maintenance.refresh import update_stored_report
from vouchline.plans.profiling.profiles import summarize_profiles
from vouchline.plans.validation.rules import DEFAULT_POLICY, Policy
from vouchline.session import build_session

_MAX_SUMMARY_ROWS = 500
_MAX_RESULT_ROWS = 30
_TRUNCATE_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vouchline").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except (FileNotFoundError, NotADirectoryError, ValueError) as error:
        raise SystemExit(f"error: {error}") from error


def _run_batch_command(
    input_dir: str,
    output_dir: str,
    single_file: bool,
    time_formats: list[str],
    **choices,
) -> None:
    spark, policy = build_session(), Policy(**choices)
    summary = run_batch(
        spark,
        input_dir,
        output_dir,
        policy,
        single_file=single_file,
        time_formats=time_formats,
    )
    sections = {
        "Tables": summary.manifest,
        "Skipped files": summary.files.filter("failure IS NOT NULL"),
        "Cleaning": summary.cleaning,
        "Profiles": summarize_profiles(summary.profiles),
        "Validation": summary.totals,
    }
    for title, df in sections.items():
        print(title)
        df.show(_MAX_SUMMARY_ROWS, truncate=_TRUNCATE_WIDTH)


def _run_refresh_command(
    data_dir: str, output_dir: str, arrivals: str | None, **choices
) -> None:
    report_df = update_stored_report(
        build_session(), data_dir, output_dir, arrivals, Policy(**choices)
    )
    report_df.groupBy("change_kind").count().show()


def _run_job_command(
    job: Callable[..., DataFrame], data_dir: str, save: str | None, **options
) -> None:
    result_df = job(build_session(), data_dir, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(_MAX_RESULT_ROWS, truncate=_TRUNCATE_WIDTH)


def _list_jobs() -> None:
    for name in jobs.__all__:
        print(f"{name:30} {_get_job_summary(getattr(jobs, name))}")


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline", description="Referral validation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="load, clean, profile and validate a folder of CSV exports"
    )
    run_parser.set_defaults(command=_run_batch_command)
    run_parser.add_argument(
        "input_dir", help="folder with one <table>.csv for each table"
    )
    run_parser.add_argument(
        "output_dir", help="folder for the report, the cleaned tables and the summary"
    )
    _add_policy_options(run_parser)
    run_parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        dest="time_formats",
        metavar="PATTERN",
        help="a Spark datetime pattern to accept besides ISO 8601; may be repeated",
    )
    run_parser.add_argument(
        "--legacy", action="store_true", help="reproduce the faults of older reports"
    )
    run_parser.add_argument(
        "--single-file", action="store_true", help="write the report as one report.csv"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", help="store the report, or revise it for new arrivals"
    )
    refresh_parser.set_defaults(command=_run_refresh_command)
    refresh_parser.add_argument(
        "data_dir", help="folder with all Parquet exports, the arrivals included"
    )
    refresh_parser.add_argument("output_dir", help="folder that keeps the report")
    refresh_parser.add_argument(
        "--arrivals", help="folder with only the new rows; without it, all is validated"
    )
    _add_policy_options(refresh_parser)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet exports"
    )
    job_subparsers = job_parser.add_subparsers(required=True, metavar="NAME")
    for name in jobs.__all__:
        job_fn = getattr(jobs, name)
        _add_job_options(
            job_subparsers.add_parser(name, description=_get_job_summary(job_fn)),
            job_fn,
        )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_POLICY.as_of,
        help="day on which memberships must be active (default: %(default)s)",
    )
    parser.add_argument(
        "--lead-key",
        choices=["source_transaction_id", "referee_id"],
        default=DEFAULT_POLICY.lead_key,
        help="column that names a lead referral's lead (default: %(default)s)",
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose each optional job parameter as a CLI option, inferring its type from its default value."""
    parser.set_defaults(command=_run_job_command, job=job)
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet for each table"
    )
    parser.add_argument(
        "--save", help="new folder for the result as Parquet; without it, it is shown"
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        float: {"type": float},
        date: {"type": date.fromisoformat},
        tuple: {"type": date.fromisoformat, "nargs": "+"},
    }
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **kwargs_by_type.get(type(parameter.default), {}),
            )
