"""Command-line interface to deploy a lake, edit its control table, run pipelines and inspect tables."""

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.control import manifest
from siltworks.control.table import (
    INSERTED,
    MANIFEST_SORT_COLUMNS,
    REQUEST_SCHEMA,
    get_enabled_tables,
    find_validation_errors,
    insert_rows,
    update_rows,
)
from siltworks.errors import ConfigurationError, SiltworksError
from siltworks.plans.audit import CHECKS, run_audit
from siltworks.plans.daily import deploy, run_daily
from siltworks.plans.ingestion import PollSettings, rewind_cursor, run_ingestion
from siltworks.plans.repair import RepairSettings, run_repair, roll_back_polls
from siltworks.plans.transform import run_transform
from siltworks.runtime import create_small_dataframe
from siltworks.sales.gold import GOLD_TABLES_BY_NAME, GOLD_TABLES, GoldTable
from siltworks.sales.views import LIVE_VIEWS, LiveDailyVolume
from siltworks.session import build_session
from siltworks.sources.connections import open_source
from siltworks.tables.lake import LOCATIONS, Lake

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command. Return exit code 1 on an error that requires operator action."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("siltworks").setLevel(logging.INFO)
    spark = build_session(f"siltworks {arguments.name}", dict(arguments.conf))
    try:
        result_df = arguments.command(spark, arguments)
    except SiltworksError as error:
        print(f"siltworks: {error}", file=sys.stderr)
        return 1
    if result_df is not None and arguments.output:
        result_df.write.parquet(arguments.output)
    elif result_df is not None:
        result_df.show(arguments.show, truncate=False)
    return 0


def _deploy(spark: SparkSession, arguments: Arguments) -> None:
    """Create the control table and the ingestion spec if they do not exist."""
    deploy(_lake(spark, arguments), arguments.spec, arguments.connection)


def _add_table(spark: SparkSession, arguments: Arguments) -> None:
    """Insert a control row so that the next run loads the table."""
    destination = (
        arguments.destination_catalog,
        arguments.destination_schema,
        arguments.destination,
    )
    request = (
        *arguments.source,
        *destination,
        arguments.driving_column,
        arguments.keys,
        arguments.scd_type,
        True,
    )
    result = insert_rows(
        _lake(spark, arguments).control(),
        create_small_dataframe(spark, [request], REQUEST_SCHEMA),
    ).first()
    if result.verdict != INSERTED:
        raise ConfigurationError(f"The control row was rejected: {result.verdict}.")


def _edit_table(spark: SparkSession, arguments: Arguments) -> None:
    """Enable, disable or update the control rows for a destination."""
    control = _lake(spark, arguments).control()
    condition = F.col("destination_table") == arguments.destination
    if control.read().filter(condition).isEmpty():
        raise ConfigurationError(
            f"No control row has the destination {arguments.destination!r}."
        )
    updates = {name: vars(arguments).get(name) for name in REQUEST_SCHEMA.names}
    update_rows(
        control,
        condition,
        {name: value for name, value in updates.items() if value is not None},
    )


def _tables(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the enabled control rows."""
    return get_enabled_tables(_lake(spark, arguments).read_control()).orderBy(
        *MANIFEST_SORT_COLUMNS
    )


def _validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the enabled control rows that fail validation."""
    return find_validation_errors(_lake(spark, arguments).read_control())


def _export_manifest(spark: SparkSession, arguments: Arguments) -> None:
    """Export the manifest defined by the control table to a new directory for review."""
    manifest.export_list(_lake(spark, arguments).read_control(), arguments.folder)


def _reconcile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Diff the deployed manifest against the control table by field and destination; --apply replaces the manifest."""
    lake = _lake(spark, arguments)
    control_df = lake.read_control()
    specs = lake.specs()
    diff_df = manifest.diff_manifest_fields(control_df, specs.read(), arguments.spec)
    diff_df.orderBy(diff_df.columns).show(arguments.show, truncate=False)
    return manifest.reconcile(control_df, specs, arguments.spec, arguments.apply)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest the tables in the deployed manifest into bronze."""
    _print_reports(
        run_ingestion(
            _lake(spark, arguments),
            arguments.spec,
            settings=_build_poll_settings(arguments),
        )
    )


def _transform(spark: SparkSession, arguments: Arguments) -> None:
    """Merge new bronze records into silver, then refresh gold."""
    lake = _lake(spark, arguments)
    gold_tables = _select_gold_tables(arguments)
    _print_reports(
        run_transform(
            lake, arguments.as_of, rebuild=arguments.rebuild, gold_tables=gold_tables
        ).reports
    )


def _daily(spark: SparkSession, arguments: Arguments) -> None:
    """Reconcile, ingest and transform, stopping at the first stage that fails."""
    lake = _lake(spark, arguments)
    settings = _build_poll_settings(arguments)
    gold_tables = _select_gold_tables(arguments)
    result = run_daily(
        lake,
        arguments.spec,
        arguments.as_of,
        settings=settings,
        gold_tables=gold_tables,
    )
    _print_reports([*result.polls, *result.transform.reports])


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Stream new bronze records into a live view in micro-batches."""
    view_class = LIVE_VIEWS[arguments.view]
    lake = _lake(spark, arguments)
    view = (
        LiveDailyVolume(lake, arguments.as_of)
        if view_class is LiveDailyVolume
        else view_class(lake)
    )
    view.run()


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Read full source snapshots and apply the deletes and updates missed by polling to silver and gold."""
    lake = _lake(spark, arguments)
    settings = RepairSettings(arguments.taken_at, arguments.allow_empty)
    source = open_source(
        spark,
        manifest.read_deployment(lake.specs().read(), arguments.spec).connection_name,
    )
    destinations = arguments.destinations or None
    gold_tables = _select_gold_tables(arguments)
    result = run_repair(
        lake,
        source,
        settings,
        arguments.as_of,
        only=destinations,
        gold_tables=gold_tables,
    )
    _print_reports(result.reports.values())
    for name, reason in result.skipped.items():
        print(f"silver_{name} is skipped: {reason}")


def _rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Roll back the polls in a time range from silver and gold. Their records remain in bronze."""
    lake = _lake(spark, arguments)
    time_range = (arguments.since, arguments.until)
    gold_tables = _select_gold_tables(arguments)
    roll_back_polls(
        lake,
        arguments.destinations,
        *time_range,
        arguments.as_of,
        gold_tables=gold_tables,
    )


def _rewind_cursor(spark: SparkSession, arguments: Arguments) -> None:
    """Rewind a destination's cursor so that the next poll starts from an earlier driving-column value."""
    rewind_cursor(
        _lake(spark, arguments), arguments.spec, arguments.destination, arguments.value
    )


def _audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run an audit check on the bronze table of every enabled destination."""
    return run_audit(_lake(spark, arguments), arguments.check)


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Query the lake's tables by name, such as control, bronze_orders or silver_orders."""
    _lake(spark, arguments).register_views()
    return spark.sql(arguments.query)


def _list_unused_folders(spark: SparkSession, arguments: Arguments) -> None:
    """Print the data directories that are no longer used by any table, without deleting them."""
    for folder in _lake(spark, arguments).unused_folders():
        print(folder)


def _run_job(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in job, such as quality.bronze_freshness, on a data directory or a lake."""
    return arguments.job(spark, arguments.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    session, lake, spec, polling, gold, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    session.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    lake.add_argument("--lake", required=True, help="the folder that holds the lake")
    for location in LOCATIONS:
        lake.add_argument(f"--{location}-folder", help=f"instead of LAKE/{location}")
    lake.add_argument(
        "--catalog-schema", help="publish silver and gold as views in this schema"
    )
    lake.add_argument(
        "--bronze-in-catalog",
        action="store_true",
        help="register bronze under its destination's name",
    )
    lake.add_argument(
        "--control-table",
        help="a control table in the catalog, instead of the lake's own",
    )
    spec.add_argument(
        "--spec",
        default=manifest.PROD_SPEC_NAME,
        help="the ingestion spec (default: %(default)s)",
    )
    polling.add_argument(
        "--lookback-minutes",
        type=int,
        default=0,
        help="overlap below a date or time cursor",
    )
    polling.add_argument(
        "--lookback-steps",
        type=int,
        default=0,
        help="overlap below a counter or row version",
    )
    per_table_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "DESTINATION=N",
    }
    polling.add_argument(
        "--table-lookback-minutes",
        help="another overlap for one table",
        **per_table_kwargs,
    )
    polling.add_argument(
        "--table-lookback-steps",
        help="another overlap for one table",
        **per_table_kwargs,
    )
    gold.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="where the trailing window counts back from",
    )
    gold.add_argument(
        "--gold-tables",
        nargs="*",
        choices=GOLD_TABLES_BY_NAME,
        default=[table.name for table in GOLD_TABLES],
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=100, help="without --output, how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="siltworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[session, *parents],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("deploy", _deploy, lake, spec).add_argument(
        "--connection", required=True
    )

    add_table_parser = add_command("add-table", _add_table, lake)
    add_table_parser.add_argument("destination")
    add_table_parser.add_argument(
        "--source", nargs=3, required=True, metavar=("DATABASE", "SCHEMA", "TABLE")
    )
    add_table_parser.add_argument("--driving-column", required=True)
    add_table_parser.add_argument("--keys", nargs="+", required=True)
    add_table_parser.add_argument("--scd-type", type=int, choices=(1, 2), default=1)
    add_table_parser.add_argument("--destination-catalog", default="spark_catalog")
    add_table_parser.add_argument("--destination-schema", default="bronze")

    edit_table_parser = add_command("edit-table", _edit_table, lake)
    edit_table_parser.add_argument("destination")
    edit_table_parser.add_argument("--enabled", action=argparse.BooleanOptionalAction)
    edit_table_parser.add_argument("--destination-catalog")
    edit_table_parser.add_argument("--destination-schema")
    edit_table_parser.add_argument("--driving-column")
    edit_table_parser.add_argument("--keys", nargs="+", dest="primary_keys")
    edit_table_parser.add_argument("--scd-type", type=int, choices=(1, 2))

    add_command("tables", _tables, lake, output)
    add_command("validate", _validate, lake, output)
    add_command("export-list", _export_manifest, lake).add_argument("folder")
    add_command("reconcile", _reconcile, lake, spec, output).add_argument(
        "--apply", action="store_true"
    )
    add_command("ingest", _ingest, lake, spec, polling)
    add_command("transform", _transform, lake, gold).add_argument(
        "--rebuild",
        nargs="+",
        default=(),
        metavar="NAME",
        help="rebuild these destinations or gold tables in full",
    )
    add_command("daily", _daily, lake, spec, polling, gold)

    stream_parser = add_command("follow", _stream, lake)
    stream_parser.add_argument("view", choices=LIVE_VIEWS)
    stream_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="where the daily volume counts back from",
    )

    repair_parser = add_command("repair", _repair, lake, spec, gold)
    repair_parser.add_argument(
        "destinations", nargs="*", help="default: all that are enabled"
    )
    repair_parser.add_argument(
        "--taken-at",
        type=datetime.fromisoformat,
        help="when deleted keys count as gone, in UTC",
    )
    repair_parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="let an empty source table delete every row",
    )

    rollback_parser = add_command("withdraw", _rollback, lake, gold)
    rollback_parser.add_argument("destinations", nargs="+")
    rollback_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the first poll time, in UTC",
    )
    rollback_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        required=True,
        help="the first one that stays",
    )

    rewind_parser = add_command("rewind", _rewind_cursor, lake, spec)
    rewind_parser.add_argument("destination")
    rewind_parser.add_argument(
        "value", help="a time, a number, or a row version in hexadecimal"
    )

    add_command("audit", _audit, lake, output).add_argument("check", choices=CHECKS)
    add_command("sql", _sql, lake, output).add_argument("query")
    add_command("unused-folders", _list_unused_folders, lake)

    job_parser = add_command("job", _run_job, output)
    job_parser.add_argument("job", type=_resolve_job, metavar="MODULE.FUNCTION")
    job_parser.add_argument("data_dir")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"siltworks.jobs.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}: {error}"
        ) from error


def _lake(spark: SparkSession, arguments: Arguments) -> Lake:
    field_names = {field.name for field in fields(Lake)}
    overrides = {
        name: value
        for name, value in vars(arguments).items()
        if name in field_names and value
    }
    return Lake.under(spark, arguments.lake, **overrides)


def _build_poll_settings(arguments: Arguments) -> PollSettings:
    lookback = timedelta(minutes=arguments.lookback_minutes)
    time_lookbacks = {
        name: timedelta(minutes=int(minutes))
        for name, minutes in arguments.table_lookback_minutes
    }
    step_lookbacks = {
        name: int(steps) for name, steps in arguments.table_lookback_steps
    }
    return PollSettings(
        lookback,
        arguments.lookback_steps,
        table_lookbacks=time_lookbacks | step_lookbacks,
    )


def _select_gold_tables(arguments: Arguments) -> list[GoldTable]:
    return [GOLD_TABLES_BY_NAME[name] for name in dict.fromkeys(arguments.gold_tables)]


def _print_reports(reports: Iterable[object]) -> None:
    for report in reports:
        print(
            ", ".join(
                f"{name}={value}"
                for name, value in asdict(report).items()
                if value not in (None, ())
            )
        )
