"""The command line: update a catalog, register a utility, withdraw files, run a job or SQL."""

import argparse
import datetime
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from feederlake import jobs
from feederlake.options import ModelOptions
from feederlake.plans.update import run_update
from feederlake.plans.withdrawals import withdraw_files
from feederlake.session import build_session
from feederlake.storage.catalog import Catalog

CATALOG_CONF_KEY = "spark.feederlake.catalog"


def _open_catalog(
    path: str | None,
    history_dir: str | None = None,
    options: ModelOptions | None = None,
) -> Catalog:
    spark = build_session()
    path = path or spark.conf.get(CATALOG_CONF_KEY, None)
    if not path:
        raise SystemExit(f"Give --catalog or set {CATALOG_CONF_KEY}")
    return Catalog(spark, path, history_dir, options)


def _options_file(path: str) -> ModelOptions:
    try:
        return ModelOptions(**tomllib.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _update(arguments: argparse.Namespace) -> None:
    catalog = _open_catalog(arguments.catalog, arguments.history, arguments.options)
    run_update(
        catalog,
        arguments.landing,
        retries=arguments.retries,
        retry_wait_seconds=arguments.retry_wait,
    )
    if arguments.compact:
        catalog.compact()
    catalog.row_counts().show(len(catalog.tables()), truncate=False)


def _register(arguments: argparse.Namespace) -> None:
    declaration = arguments.declaration.read_text("utf-8")
    for feed in _open_catalog(arguments.catalog).register_utility(declaration):
        print(f"Registered {feed.folder}")


def _withdraw(arguments: argparse.Namespace) -> None:
    catalog = _open_catalog(arguments.catalog)
    withdraw_files(
        catalog, catalog.spark.createDataFrame(zip(arguments.file_id), "file_id bigint")
    )
    run_update(catalog)


def _obsolete(arguments: argparse.Namespace) -> None:
    for folder in _open_catalog(arguments.catalog).obsolete_folders():
        print(folder.path)


def _list(_: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _cast_to_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _cast_to_default_type(default[0], part) for part in raw_value.split(",")
        )
    if isinstance(default, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    if isinstance(default, datetime.date):
        return type(default).fromisoformat(raw_value)
    return raw_value if default is None else type(default)(raw_value)


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    try:
        overrides = dict(assignment.split("=", 1) for assignment in assignments)
        return {
            name: _cast_to_default_type(defaults[name], value)
            for name, value in overrides.items()
        }
    except (KeyError, TypeError, ValueError) as error:
        valid_names = ", ".join(defaults) or "no parameters"
        raise SystemExit(
            f"Bad --set for {job.__name__}, which takes {valid_names}: {error}"
        ) from error


def _run(arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    parameters = _parse_job_parameters(job, arguments.set)
    _write_or_show(job(build_session(), arguments.data, **parameters), arguments.output)


def _sql(arguments: argparse.Namespace) -> None:
    catalog = _open_catalog(arguments.catalog)
    catalog.register_views()
    _write_or_show(catalog.spark.sql(arguments.query), arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feederlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    catalog_help = f"the catalog's folder (default: the setting {CATALOG_CONF_KEY})"
    output_help = "a new folder for the result (default: show its first rows)"

    update = subparsers.add_parser(
        "update", help="load new files and update silver and gold"
    )
    update.add_argument("--catalog", help=catalog_help)
    update.add_argument(
        "--landing", help="the folder in which utility/feed/file deliveries land"
    )
    update.add_argument(
        "--history", help="a data folder whose feed tables a new catalog adopts"
    )
    update.add_argument(
        "--options", type=_options_file, help="a TOML file of cleaning options"
    )
    update.add_argument(
        "--compact", action="store_true", help="rewrite tables for faster reading"
    )
    update.add_argument(
        "--retries", type=int, default=2, help="attempts after a failure"
    )
    update.add_argument("--retry-wait", type=float, default=300, metavar="SECONDS")
    update.set_defaults(action=_update)

    register = subparsers.add_parser("register", help="declare a further utility")
    register.add_argument("declaration", type=Path, help="its TOML file")
    register.add_argument("--catalog", help=catalog_help)
    register.set_defaults(action=_register)

    withdraw = subparsers.add_parser(
        "withdraw", help="take files back and repair all tables"
    )
    withdraw.add_argument(
        "file_id", type=int, nargs="+", help="as in bronze and in file checks"
    )
    withdraw.add_argument("--catalog", help=catalog_help)
    withdraw.set_defaults(action=_withdraw)

    obsolete = subparsers.add_parser(
        "obsolete", help="list the folders that can be deleted"
    )
    obsolete.add_argument("--catalog", help=catalog_help)
    obsolete.set_defaults(action=_obsolete)

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs.__all__, metavar="job")
    run.add_argument("--data", required=True, help="a data folder or a catalog")
    run.add_argument("--output", help=output_help)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.set_defaults(action=_run)

    sql = subparsers.add_parser(
        "sql", help="query a catalog's tables, named like gold_circuit"
    )
    sql.add_argument("query")
    sql.add_argument("--catalog", help=catalog_help)
    sql.add_argument("--output", help=output_help)
    sql.set_defaults(action=_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.action(arguments)
