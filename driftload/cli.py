"""Load JSON files whose schema drifts into flat tables, and run the jobs around that load."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.times import current_second
from driftload.ingest.archive import Locations
from driftload.ingest.erasure import erase_departed
from driftload.ingest.feed import STAFF, Feed
from driftload.ingest.loader import Loader, Safeguards, database_loader
from driftload.jobs import all_jobs
from driftload.session import get_session
from driftload.sources.catalog import CatalogTable
from driftload.sources.keyed_table import KeyedTable
from driftload.sources.scratch import workspace
from driftload.sources.store import Table
from driftload.streaming.landing import watch_landing
from driftload.streaming.runner import TriggerConfig

_JSON_FILE = {
    "type": lambda path: json.loads(Path(path).read_text()),
    "metavar": "JSON_FILE",
}

# argparse options for each parameter type. Any other type is parsed as a plain string.
_ARGUMENT_OPTIONS_BY_TYPE = {
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    timedelta: {
        "type": lambda text: timedelta(minutes=float(text)),
        "metavar": "MINUTES",
    },
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str] | None: _JSON_FILE,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_session()
    with workspace(spark):
        options.command(spark, options)


def build_parser() -> ArgumentParser:
    """Build the parser for ``load``, ``watch``, ``erase``, ``show`` and ``run <job>``."""
    parser = ArgumentParser(prog="driftload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load = subparsers.add_parser(
        "load", help="load the files that have landed, then stop"
    )
    _add_load_options(load)
    load.add_argument(
        "--next", action="store_true", help="only the good file that landed first"
    )
    load.add_argument(
        "--run-time",
        **_ARGUMENT_OPTIONS_BY_TYPE[datetime],
        help="the rows' load time; default now",
    )
    load.set_defaults(command=_load)

    watch = subparsers.add_parser("watch", help="load files as they land")
    _add_load_options(watch)
    _add_pace_options(watch)
    watch.set_defaults(command=_watch)

    erase = subparsers.add_parser(
        "erase", help="erase people who have left from files and table"
    )
    erase.add_argument(
        "--archive", required=True, help="the folder below which files are kept"
    )
    erase.add_argument(
        "--tables", required=True, help="the folder of the table and the report"
    )
    erase.set_defaults(command=_erase)

    show = subparsers.add_parser(
        "show", help="show or copy a table that a load or a job has stored"
    )
    show.add_argument("path", help="the table's folder")
    show.add_argument(
        "--key", nargs="+", default=[STAFF.key], help="its key, if it is merged"
    )
    _add_result_option(show)
    show.set_defaults(command=_show)

    run = subparsers.add_parser(
        "run", help="run a job over a folder of tables; --help lists them"
    )
    job_subparsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        help_kwargs = {"help": description.splitlines()[0], "description": description}
        job_parser = job_subparsers.add_parser(
            name, **help_kwargs, formatter_class=RawDescriptionHelpFormatter
        )
        _add_job_options(job_parser, job)
        job_parser.set_defaults(command=partial(_run, job))
    return parser


def _load(spark: SparkSession, options: Namespace) -> None:
    loader = _build_loader(spark, options)
    load = loader.load_next if options.next else loader.load_backlog
    if not load(options.run_time or current_second()):
        print("No files are waiting.")


def _watch(spark: SparkSession, options: Namespace) -> None:
    watch_landing(
        _build_loader(spark, options), _dataclass_from_options(TriggerConfig, options)
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    table = KeyedTable(spark, f"{options.tables}/{STAFF.table}", [STAFF.key])
    report = Table(spark, f"{options.tables}/erasure_report")
    erase_departed(spark, table, options.archive, report)
    report.read().where("needs_review").show(truncate=False)


def _show(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(KeyedTable(spark, options.path, options.key).read(), options)


def _run(
    job: Callable[..., DataFrame], spark: SparkSession, options: Namespace
) -> None:
    job_kwargs = {
        p.name: (
            _dataclass_from_options(TriggerConfig, options)
            if p.annotation is TriggerConfig
            else getattr(options, p.name)
        )
        for p in _job_parameters(job)
    }
    _write_or_show(job(spark, options.data_dir, **job_kwargs), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.result:
        df.write.parquet(options.result)
    else:
        df.show()


def _build_loader(spark: SparkSession, options: Namespace) -> Loader:
    locations = _dataclass_from_options(Locations, options)
    feed = _dataclass_from_options(Feed, options)
    safeguards = _dataclass_from_options(Safeguards, options)
    target = None
    if options.url:
        jdbc_args = options.url, options.options, options.connections
        return database_loader(spark, locations, *jdbc_args, feed, safeguards)
    if options.view:
        table = KeyedTable(spark, f"{locations.tables}/{feed.table}", [feed.key])
        target = CatalogTable(table, options.view)
    return Loader(spark, locations, target, feed=feed, safeguards=safeguards)


def _dataclass_from_options[Settings](
    cls: type[Settings], options: Namespace
) -> Settings:
    """Instantiate a dataclass from the options that match its field names."""
    return cls(
        **{f.name: getattr(options, f.name) for f in fields(cls) if f.name in options}
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="the folder below which files land"
    )
    parser.add_argument(
        "--archive", required=True, help="the folder below which they are kept"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of the table, history and logs"
    )

    feed_group = parser.add_argument_group("the files; by default staff records")
    feed_group.add_argument(
        "--table", default=STAFF.table, help="the name of the target table"
    )
    feed_group.add_argument(
        "--suffix", default=STAFF.suffix, help="how the names of the files end"
    )
    feed_group.add_argument(
        "--key", default=STAFF.key, type=str.lower, help="the field to replace by"
    )
    feed_group.add_argument(
        "--known-fields", default=STAFF.known_fields, help="the expected schema"
    )

    safeguards_group = parser.add_argument_group(
        "what makes a single file fail while the others load"
    )
    for flag, help_text in {
        "--require-key": "it would give a row without a key",
        "--keep-archived": "its place in the archive is taken",
        "--isolate-errors": "opening, merging or moving it raises an error",
    }.items():
        safeguards_group.add_argument(flag, action="store_true", help=help_text)

    target_group = parser.add_argument_group(
        "the target; by default Parquet under --tables"
    )
    exclusive_group = target_group.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--view", help="also show the table under this name in Spark's catalog"
    )
    exclusive_group.add_argument(
        "--url", help="keep table and history in the database at this JDBC address"
    )
    target_group.add_argument(
        "--options", **_JSON_FILE, help="JDBC options, such as user and password"
    )
    target_group.add_argument(
        "--connections", type=int, default=8, help="JDBC connections at once"
    )


def _add_pace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all files that are there"
    )
    parser.add_argument(
        "--poll-every", help="such as '10 seconds'; default: stop when caught up"
    )


def _add_result_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="a new Parquet folder; without it, a few rows are shown"
    )


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    _add_result_option(parser)
    for parameter in _job_parameters(job):
        if parameter.annotation is TriggerConfig:
            _add_pace_options(parser)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
                default=(
                    current_second()
                    if parameter.name == "run_time"
                    else parameter.default
                ),
                help="default: %(default)s",
            )


def _job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters after ``(spark, data_dir)``."""
    return list(inspect.signature(job).parameters.values())[2:]
