"""Command-line interface for running lake jobs from ``spark-submit`` or an orchestrator."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake import commands
from meterlake.plans import jobs, runs
from meterlake.plans.config import LakeConfig
from meterlake.plans.lake import Lake
from meterlake.queries import all_queries
from meterlake.session import build_session
from meterlake.sources.partitions import Month
from meterlake.streaming.registry import STREAMS
from meterlake.streaming.sources import BATCH_BYTES

MAX_DISPLAY_ROWS = 100

# Maps each single-step job to the options it requires in addition to --table-name.
_STEP_COMMANDS = {
    jobs.raw_to_bronze: ("dataset", "raw-path", "bronze-path"),
    jobs.bronze_to_silver: ("dataset", "rule-name", "bronze-path", "silver-path"),
    jobs.silver_to_gold: ("mart-name", "silver-path", "gold-path"),
}

# Maps each lake command to the options it accepts in addition to --config.
_LAKE_COMMANDS = {
    commands.fetch: ("month", "until", "resume"),
    commands.run: ("month", "until", "resume", "layers"),
    commands.stream: ("dataset", "name", "every", "batch-bytes"),
    commands.answer: ("dataset", "month", "until", "output"),
    commands.profile: ("dataset", "month", "until", "output"),
    commands.verify: ("dataset", "month", "until", "output"),
    commands.reconcile: ("dataset", "output"),
    commands.register: (),
    commands.compact: (),
}

_OPTIONS = {
    "dataset": {"required": True, "help": "a name from the configuration"},
    "month": {"type": Month.parse, "help": "such as 2023-05"},
    "until": {
        "type": Month.parse,
        "help": "the last month of a range that starts at --month",
    },
    "resume": {"action": "store_true", "help": "skip what is already up to date"},
    "layers": {"nargs": "+", "choices": runs.LAYERS, "default": runs.LAYERS},
    "name": {"required": True, "choices": STREAMS.names()},
    "every": {
        "help": "such as '5 minutes'; without it, the stream stops once it has caught up"
    },
    "batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "about the most to take at once",
    },
    "output": {
        "help": "a new folder for the whole result; without it, the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a task failed, 2 if the command was rejected.

    A month with no input does not count as a failure.
    """
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    handler = options.pop("handler")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return handler(spark or build_session(f"meterlake {command}"), **options) or 0
    except (ValueError, FileNotFoundError) as error:
        print(f"meterlake {command}: {error}", file=sys.stderr)
        return 2


def _run_step(spark: SparkSession, job: Callable, **arguments: str) -> None:
    row_count = job(spark, **arguments)
    print(runs.NO_INPUT if row_count is None else f"{runs.WRITTEN} {row_count}")


def _run_on_lake(
    spark: SparkSession,
    job: Callable,
    config: str,
    output: str | None = None,
    **options,
) -> int:
    if "month" in options:
        options["months"] = _get_month_range(options.pop("month"), options.pop("until"))
    results = job(Lake(spark, LakeConfig.load(config)), **options)
    if isinstance(results, Mapping):
        _write_or_show(results, output)
        return 0
    for result in results:
        count = "" if result.row_count is None else result.row_count
        print(f"{result.dataset_name} {result.task} {result.status} {count}".rstrip())
    return int(any(result.status == runs.FAILED for result in results))


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a predefined query against a directory of published tables."""
    _write_or_show({name: all_queries()[name](spark, data_dir)}, output)


def _get_month_range(first: Month | None, last: Month | None) -> list[Month] | None:
    if last and not (first and first <= last):
        raise ValueError("--until needs a --month that isn't later")
    return first.through(last or first) if first else None


def _write_or_show(dataframes: Mapping[str, DataFrame], output: str | None) -> None:
    for name, df in dataframes.items():
        if output:
            df.write.parquet(f"{output}/{name}")
        else:
            print(name)
            df.show(MAX_DISPLAY_ROWS, truncate=80)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlake", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for job, required_options in _STEP_COMMANDS.items():
        step_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=_get_docstring_summary(job)
        )
        step_parser.set_defaults(handler=_run_step, job=job)
        for option in (*required_options, "table-name"):
            step_parser.add_argument(f"--{option}", required=True)
        step_parser.add_argument(
            "--partition-keys", default="", help="such as ano,mes; empty for all"
        )
        step_parser.add_argument(
            "--partition-values", default="", help="such as 2023,01"
        )
        if "period" in inspect.signature(job).parameters:
            step_parser.add_argument(
                "--period", default="", help="to report on, such as 2024-01,2024-12"
            )

    for job, options in _LAKE_COMMANDS.items():
        command_parser = subparsers.add_parser(
            job.__name__, help=_get_docstring_summary(job)
        )
        command_parser.set_defaults(handler=_run_on_lake, job=job)
        command_parser.add_argument(
            "--config", required=True, help="a YAML or JSON file"
        )
        for option in options:
            command_parser.add_argument(f"--{option}", **_OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query",
        help=_get_docstring_summary(_run_query),
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(query)}"
            for name, query in all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(handler=_run_query)
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="listed below"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of published tables"
    )
    query_parser.add_argument("--output", **_OPTIONS["output"])
    return parser
