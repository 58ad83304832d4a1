"""Command-line interface: ``python -m holdfast JOB DATA_DIR [--output-dir FOLDER] [job options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from holdfast import plans
from holdfast.session import build_session
from holdfast.sources.catalog import Catalog
from holdfast.sources.tables import write_table

# argparse settings for each supported job parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``holdfast.plans`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            params = inspect.signature(func).parameters.values()
            required_params = [
                param.name for param in params if param.default is param.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = func
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Subscription churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of source tables, or catalog:NAMESPACE"
        )
        subparser.add_argument(
            "--output-dir",
            help=f"where to save the job's files, and its result as {name}",
        )
        subparser.add_argument(
            "--catalog",
            nargs=2,
            metavar=("NAMESPACE", "FOLDER"),
            help=f"name the tables that were saved in the folder, and replace the table {name} there by the result",
        )
        for param in inspect.signature(job).parameters.values():
            if (
                param.kind is param.KEYWORD_ONLY
                and param.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                option = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=param.default,
                    help="default: %(default)s",
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name, output_dir, catalog_args = map(
        options.pop, ("job", "output_dir", "catalog")
    )
    job = discover_jobs()[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session()
    catalog = catalog_args and Catalog(spark, *catalog_args)
    result_df = job(spark, **options)
    result_df = catalog.save(result_df, job_name) if catalog else result_df
    (write_table(result_df, output_dir, job_name) if output_dir else result_df).show()
