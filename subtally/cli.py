"""Load, build, test and query a subscription-revenue warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.catalog import discover_queries
from subtally.functions.dates import month_end
from subtally.metrics.dashboard import GRAINS, Slice
from subtally.models.graph import Models
from subtally.plans import merge
from subtally.plans.build import (
    OutdatedMartsError,
    compute_control_totals,
    rebuild_marts,
    register_views,
)
from subtally.plans.load import LoadResult, load_folder
from subtally.plans.publish import publish
from subtally.plans.refresh import check_warehouse, refresh_warehouse
from subtally.plans.update import update_marts
from subtally.quality.suite import DataQualityError
from subtally.session import build_session
from subtally.sources.csv_files import CsvDropFolder, write_csv
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.warehouse import Warehouse

logger = logging.getLogger("subtally")

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if data was rejected, a data test failed, or the marts are stale."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.run(options)
    except (DataQualityError, OutdatedMartsError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _load(options: argparse.Namespace) -> None:
    """Load a folder of CSV exports into raw tables."""
    _raise_if_refused(load_folder(_open_csv_drop(options), _open_warehouse(options)))


def _run_build(options: argparse.Namespace) -> None:
    """Rebuild the marts from the raw tables."""
    warehouse = _open_warehouse(options)
    rebuild_marts(warehouse, strict=options.strict)
    compute_control_totals(warehouse).show(truncate=False)


def _run_data_tests(options: argparse.Namespace) -> None:
    """Run the data tests on the stored marts."""
    result = check_warehouse(_open_warehouse(options))
    result.to_frame(_get_spark_session(options)).show(_MAX_DISPLAY_ROWS, truncate=False)
    result.raise_if_failed()


def _run_refresh(options: argparse.Namespace) -> None:
    """Load, build and test in one run, resuming if previously interrupted."""
    result = refresh_warehouse(
        _open_csv_drop(options), _open_warehouse(options), strict=options.strict
    )
    result.report.show(_MAX_DISPLAY_ROWS, truncate=False)
    _raise_if_refused(result.loads)
    result.tests.raise_if_failed()


def _run_merge(options: argparse.Namespace) -> None:
    """Merge new files from dated CSV exports into the source tables for the next build."""
    applied_dates = merge.apply_exports(
        merge.ALL_RULES, _open_csv_drop(options), _open_warehouse(options)
    )
    logger.info("applied %s", ", ".join(map(str, applied_dates)) or "nothing new")


def _run_update(options: argparse.Namespace) -> None:
    """Merge new files one export at a time, rebuild the marts after each, and report the changes."""
    report = update_marts(_open_csv_drop(options), _open_warehouse(options))
    report.orderBy("exported_on", "mart_name", ascending=[False, True]).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _publish(options: argparse.Namespace) -> None:
    """Register the raw, staging, intermediate and marts schemas in Spark's catalog."""
    publish(_open_warehouse(options), options.prefix)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query, and show or export its result."""
    query = discover_queries()[options.name]
    query_kwargs = {
        name: value for name in ("as_of", "target") if (value := getattr(options, name))
    }
    if options.where or options.grain or options.months:
        query_kwargs["request"] = _build_slice(options)
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    _show_or_export(
        query(_get_spark_session(options), options.data, **query_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the raw tables, models and marts, and show or export its result."""
    spark = _get_spark_session(options)
    if options.publish:
        publish(Warehouse(spark, options.data))
    models = Models.read(spark, options.data)
    register_views(models)
    for source in SOURCE_COLUMNS:
        models.raw(source).createOrReplaceTempView(f"raw_{source}")
    _show_or_export(spark.sql(options.statement), options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _raise_if_refused(load_results: Sequence[LoadResult]) -> None:
    if refused_sources := [
        result.source for result in load_results if result.status == "refused"
    ]:
        raise DataQualityError(f"refused the files of {', '.join(refused_sources)}")


def _build_slice(options: argparse.Namespace) -> Slice:
    filters: dict[str, list[str | None]] = {}
    for condition in options.where:
        column, _, value = condition.partition("=")
        filters.setdefault(column, []).append(value or None)
    try:
        return Slice(filters, options.grain or "month", *(options.months or ()))
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _parse_month_end(text: str) -> date:
    parsed_date = date.fromisoformat(text)
    if parsed_date != month_end(parsed_date):
        raise argparse.ArgumentTypeError(f"{text} is not the last day of a month")
    return parsed_date


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _show_or_export(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_csv(result, options.csv)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _open_csv_drop(options: argparse.Namespace) -> CsvDropFolder:
    return CsvDropFolder(_get_spark_session(options), options.exports)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(options), options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="subtally", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        "exports": {"help": "folder of CSV files"},
        "warehouse": {"help": "folder of the warehouse"},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "data": {"help": "a warehouse, or a folder of raw_<source>.parquet tables"},
        "statement": {"help": "such as: SELECT * FROM mrr_by_month"},
        "--prefix": {"default": "", "help": "put before the name of each schema"},
        "--publish": {
            "action": "store_true",
            "help": "publish first, for names such as marts.dim_customers",
        },
        "--where": {
            "action": "append",
            "default": [],
            "metavar": "COLUMN=VALUE",
            "help": "a value to slice by",
        },
        "--grain": {"choices": GRAINS, "help": "the periods of a slice"},
        "--months": {
            "type": _parse_month,
            "nargs": 2,
            "metavar": "YYYY-MM",
            "help": "the first and last month of a slice",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on an unreadable date or amount",
        },
        "--as-of": {
            "type": _parse_month_end,
            "help": "the month end on which the books close",
        },
        "--target": {"help": "where the query keeps the tables that it writes"},
        "--csv": {"help": "export the result to this folder"},
    }

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    add_command("load", _load, "exports", "warehouse")
    add_command("build", _run_build, "warehouse", "--strict")
    add_command("test", _run_data_tests, "warehouse")
    add_command("refresh", _run_refresh, "exports", "warehouse", "--strict")
    add_command("merge", _run_merge, "exports", "warehouse")
    add_command("update", _run_update, "exports", "warehouse")
    add_command("publish", _publish, "warehouse", "--prefix")
    add_command(
        "query",
        _run_query,
        "name",
        "data",
        "--as-of",
        "--target",
        "--csv",
        "--where",
        "--grain",
        "--months",
    )
    add_command("sql", _run_sql, "statement", "data", "--csv", "--publish")
    add_command("list", _list_queries)
    return parser
