"""Command-line interface: `python -m showledger JOB DATA_DIR [options]`. Use `--help` to list the jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from showledger.session import build_session

JOB_PACKAGES = (
    "showledger.jobs",
    "showledger.reports",
    "showledger.streaming",
    "showledger.analytics",
)
# Help text for a job's input directory, keyed by the name of the job's second parameter.
INPUT_FOLDERS = {
    "data_dir": "folder of the raw inputs, or of a stored warehouse",
    "landing_dir": "folder with one sub-folder of files per feed",
}
_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}
OPTION_HELP = {
    "output_dir": "folder for the job's tables, sheets and run state; without it they are discarded at exit",
    "run_time": "the local time to run for, which decides what yesterday and this month are",
    "since": "load only the rows changed from this local time on",
    "first_day": "recompute only the business days from this one on",
    "deliveries": "number of deliveries in which new rows land",
    "batches": "number of batches in which new rows are streamed",
    "windows": "number of time windows in which changes are copied",
    "late_from": "in a new output folder, first build without the links and handovers changed from this time on",
    "buckets": "number of buckets of new bucketed tables; by default that of the shuffle partitions",
    "delay_hours": "how far behind the newest version of the earlier polls a version may be",
    "wait_hours": "how long after its end a business day is closed",
    "append": "keep the days already published and add only later ones",
    "tables_per_run": "stop and restart after this many tables",
    "sheets_per_run": "stop and restart after this many sheets",
}


def find_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
    input_params: Collection[str] = ("data_dir",),
) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs, keyed by name: functions that take `spark` and one of `input_params` and return a DataFrame."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] in (
                    ["spark", param] for param in input_params
                )
                if (
                    function.__module__ == module.name
                    and has_job_params
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    help_text = OPTION_HELP.get(parameter.name, "")
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        default_suffix = "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            flag,
            type=_PARSERS[param_type],
            default=parameter.default,
            help=help_text + default_suffix,
        )


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="showledger", description="Run a warehouse job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs(packages, INPUT_FOLDERS).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, input_param, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name, help=INPUT_FOLDERS[input_param.name])
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--where",
            default="true",
            help="keep only the returned rows that meet this SQL condition",
        )
        subparser.add_argument(
            "--save-to",
            help="also write the returned rows as Parquet to this new folder",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run the selected job from `packages` and show the first rows of its result."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    condition = options.pop("where")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("showledger").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options).filter(condition)
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    result_df.show(truncate=40)
