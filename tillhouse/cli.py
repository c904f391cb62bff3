"""Command-line interface: ``python -m tillhouse JOB ...``, with job parameters as arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from typing import get_args, get_origin

from tillhouse.catalog import JOBS
from tillhouse.entities import ENTITIES, Entity
from tillhouse.plans.loading import (
    SALES_POLICIES,
    BatchesRejected,
    LoadPolicy,
    raising_on_rejections,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.database import DatabaseTable

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DatabaseTable: DatabaseTable.from_file,
}
_CHOICES_BY_TYPE = {Entity: ENTITIES, LoadPolicy: SALES_POLICIES}


def _choice_settings(choices: Sequence[Entity | LoadPolicy]) -> dict:
    by_name = {choice.name: choice for choice in choices}

    def parse_choice(name: str) -> Entity | LoadPolicy:
        if name not in by_name:
            raise argparse.ArgumentTypeError(
                f"{name!r} is not one of {', '.join(by_name)}"
            )
        return by_name[name]

    return {"type": parse_choice, "metavar": "|".join(by_name)}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    settings = {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
    if arg_type in _CHOICES_BY_TYPE:
        settings = _choice_settings(_CHOICES_BY_TYPE[arg_type])
    if get_origin(parameter.annotation) is Sequence:
        settings["nargs"] = "*"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **settings)
    else:
        option = "--" + parameter.name.replace("_", "-")
        help_text = "optional" if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option, default=parameter.default, help=help_text, **settings
        )


def _add_job(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        _add_parameter(parser, parameter)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. If any batch is rejected, finish the job and then exit with status 1."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    rejection_check = nullcontext()
    if "warehouse_dir" in arguments:
        warehouse = Warehouse(spark, arguments["warehouse_dir"])
        arguments["warehouse_dir"], rejection_check = (
            warehouse.folder,
            raising_on_rejections(warehouse),
        )
    try:
        with rejection_check:
            result = jobs[job_name](spark, **arguments)
            if output_path:
                result.write.parquet(output_path)
            else:
                result.show(num_rows, truncate=False)
    except BatchesRejected as exc:
        sys.exit(str(exc))
