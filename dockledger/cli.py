"""Run one job over a folder of tables, and show or store its result."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass, replace
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.health import Thresholds
from dockledger.operators.quality import QualityError
from dockledger.plans.catalogue import discover_jobs
from dockledger.plans.commands import compact, publish_run
from dockledger.plans.loading import snapshot_run_end_to_end
from dockledger.session import build_session
from dockledger.sources.formats import CSV, JSON_LINES, PARQUET
from dockledger.zones.reading import open_data
from dockledger.zones.workspace import Workspace

_COMMANDS = {"publish_run": publish_run, "compact": compact, **discover_jobs()}
_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON_LINES)}


def _get_job_options(job: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield (name, type, default) for each job parameter after the session and data directory."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        yield parameter.name, option_type, parameter.default


def _build_parser(offered: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--output", help="new folder for the result; without it, show a part"
        )
        command.add_argument("--format", choices=_FORMATS, default=PARQUET.name)
        for option, option_type, default in _get_job_options(job):
            flags = (
                get_type_hints(option_type)
                if is_dataclass(option_type)
                else {option: option_type}
            )
            for flag, flag_type in flags.items():
                option_string = "--" + flag.replace("_", "-")
                kwargs = (
                    {"action": "store_true"}
                    if flag_type is bool
                    else {"type": flag_type}
                )
                required = default is inspect.Parameter.empty
                command.add_argument(
                    option_string,
                    default=argparse.SUPPRESS,
                    required=required,
                    **kwargs,
                )
    return parser


def _load_stored_thresholds(spark: SparkSession, args: dict[str, object]) -> Thresholds:
    """Load fallback thresholds for omitted flags from the warehouse, or else the data directory."""
    if "work_dir" in args:
        warehouse = Workspace(spark, args["work_dir"]).warehouse
        if warehouse.store.last_version():
            return warehouse.thresholds()
    return open_data(spark, args["data_dir"]).thresholds


def _resolve_job_arguments(
    spark: SparkSession, job: Callable, args: dict[str, object]
) -> dict[str, object]:
    """Build a job's keyword arguments from CLI flags. Config dataclasses validate on creation."""
    job_kwargs = {}
    for option, option_type, default in _get_job_options(job):
        if option in args:
            job_kwargs[option] = args[option]
        elif is_dataclass(option_type) and (
            flags := args.keys() & get_type_hints(option_type)
        ):
            base_config = (
                _load_stored_thresholds(spark, args)
                if option_type is Thresholds
                else default
            )
            job_kwargs[option] = replace(
                base_config, **{flag: args[flag] for flag in flags}
            )
    return job_kwargs


def _get_failure_reason(run_id: str, outcomes_df: DataFrame) -> str | None:
    """Return the reason a run failed to export its reports, or None if it succeeded."""
    run = outcomes_df.first()
    if run is None:
        return f"run {run_id} was not captured"
    if run.outcome == "exported":
        return None
    return " ".join(
        filter(None, (f"run {run_id} ended as {run.outcome}", run.failed_checks))
    )


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Callable] = _COMMANDS
) -> int:
    """Run the CLI. The exit code is 0 on success, 1 if the requested run fails, 2 for bad flags."""
    parser = _build_parser(offered)
    args = parser.parse_args(argv)
    spark, job = build_session(), offered[args.job]
    try:
        options = _resolve_job_arguments(spark, job, vars(args))
    except ValueError as error:
        parser.error(str(error))
    try:
        result_df = job(spark, args.data_dir, **options)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        _FORMATS[args.format].write(result_df, args.output)
    else:
        result_df.show(truncate=40)
    if job is snapshot_run_end_to_end and "run_id" in options:
        if failure := _get_failure_reason(options["run_id"], result_df):
            print(failure, file=sys.stderr)
            return 1
    return 0
