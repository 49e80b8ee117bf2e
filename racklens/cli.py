"""Command-line interface: `python -m racklens JOB DATA_DIR [options]`."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from racklens.plans import (
    crawls,
    details,
    models,
    pages,
    quality,
    reports,
    storage,
    streams,
    trends,
)
from racklens.session import get_session
from racklens.shop import Shop

JOB_MODULES = (
    crawls,
    pages,
    details,
    storage,
    reports,
    trends,
    quality,
    models,
    streams,
)

# Help text for shared options. Job-specific options are documented in each job's docstring.
OPTION_HELP = {
    "target": "where to write; default: a fresh folder under spark.checkpoint.dir",
    "quarantine": "where to add rejected rows; default: a fresh folder under spark.checkpoint.dir",
    "run_id": "take only this crawl",
    "name": "the name under which SQL finds the table",
    "shop": "a JSON file with the addresses, selectors and labels of another site",
    "shares_by_name": "store the outer fabric's shares by material name, and not by position",
    "min_coverage": "hold back crawls that captured a smaller share of the shop",
    "database_table": "a table in a relational database to keep equal to the catalog table",
    "url": "the database's JDBC URL",
    "options": "JDBC options as a JSON object",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="racklens", description="Competitor catalog analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            help_text = OPTION_HELP.get(option.name, "default: %(default)s")
            subparser.add_argument(
                flag,
                default=option.default,
                help=help_text,
                **_get_argument_kwargs(option)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and print or save its result."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("racklens").setLevel(logging.INFO)
    job = discover_jobs(modules)[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(get_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    """Return the argparse kwargs for an option. A site profile overlays the job's default one."""
    option_type = (typing.get_args(option.annotation) or [option.annotation])[0]
    if option_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    parsers = {Shop: partial(Shop.from_file, base=option.default), dict: json.loads}
    return {"type": parsers.get(option_type, option_type)}
