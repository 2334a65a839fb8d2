"""Command-line interface: ``python -m anaquel JOB DATA_DIR [--out-dir DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from anaquel.plans import (
    assets,
    audit,
    catalog,
    changes,
    exports,
    ingest,
    integrity,
    items,
    locations,
    migration,
    names,
    replay,
    requests,
    search,
    snapshots,
    steps,
    upkeep,
)
from anaquel.session import build_session
from anaquel.sources.tables import Tables
from anaquel.store import Store
from anaquel.streaming import backfill

_MODULES = (
    migration,
    upkeep,
    ingest,
    catalog,
    requests,
    assets,
    snapshots,
    integrity,
    changes,
    replay,
    audit,
    items,
    locations,
    search,
    names,
    exports,
    backfill,
    steps,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job and report functions, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, out_dir, n_preview_rows = map(
        options.pop, ("job", "data_dir", "out_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("anaquel").setLevel(logging.INFO)

    spark, job = build_session(), get_jobs()[job_name]
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data_dir, out_dir, **options)
    else:
        result_df = job(spark, data_dir, **options)
        if out_dir:
            store = Tables(spark, data_dir).output(out_dir)
            store.publish({job_name: result_df})
            result_df = store.read(job_name)
    if n_preview_rows:
        result_df.show(n_preview_rows)
    if out_dir:
        store = Store(spark, out_dir)
        for output_name in store.names:
            print(output_name, *store.paths(output_name), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="anaquel")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="input tables, or the output folder of another job"
        )
        subparser.add_argument("--out-dir", help="where to publish the outputs")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "out_dir":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, Mapping):
        parser.add_argument(flag, type=_pairs, default=default, metavar="NAME=NAME,...")
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in re.split(",(?=[^,]*=)", text))
