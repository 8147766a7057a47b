"""Run any job from the command line. Options are generated from the job's signature, and help from its docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from rollcall import plans, streaming
from rollcall.session import build_session
from rollcall.streaming.arrivals import Pace

log = logging.getLogger(__name__)

Jobs = dict[str, Callable[..., DataFrame]]

_PARAMETER_HELP = {
    "location": "the store to read",
    "raw": "the delivery: a folder of CSV files, or of landed tables",
    "inbox": "the folder that files arrive in",
    "school_supply": "the folder that holds oferta_educativa.parquet",
    "census_file": "the census file's path within the delivery",
    "target": "the store to write, which may be the one that is read; without it, a trial run",
}


def discover_jobs() -> Jobs:
    """Return the jobs defined in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    """Check that a function is public, requires only a session and one location, and returns a DataFrame."""
    signature = inspect.signature(func)
    if func.__name__.startswith("_") or signature.return_annotation != "DataFrame":
        return False
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return len(required) == 2 and required[0] == "spark"


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, source, *options = inspect.signature(job).parameters.values()
    subparser.add_argument(source.name, help=_PARAMETER_HELP[source.name])
    for option in options:
        if option.annotation == "Pace":
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files to take in at a time",
            )
            subparser.add_argument(
                "--every",
                help="keep looking for files at this interval, such as '1 minute'",
            )
        else:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=int if option.annotation == "int" else str,
                default=option.default,
                help=_PARAMETER_HELP.get(option.name, "default: %(default)s"),
            )
    subparser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    subparser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the output",
    )
    subparser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    subparser.add_argument(
        "--master",
        help="the Spark master; by default, that of Spark's own configuration",
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def _build_parser(offered: Jobs, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description=import_module(program).__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in offered.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Jobs | None = None,
    program: str = "rollcall",
) -> None:
    options = vars(_build_parser(offered or discover_jobs(), program).parse_args(argv))
    job, output, output_format, num_rows, master = map(
        options.pop, ("job", "output", "format", "rows", "master")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    if "target" in options and not options["target"]:
        log.warning("This is a trial run; give --target to keep what it writes")

    result_df = job(build_session(master, spark_conf), **options)
    if output:
        result_df.write.format(output_format).option("header", True).save(output)
    else:
        result_df.show(num_rows, truncate=False)
