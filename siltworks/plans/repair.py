"""Silver and gold corrections: reconcile against full source snapshots and roll back bad polls.

Neither operation modifies bronze. Both are persisted alongside silver, so they survive later runs and rebuilds, and
both are safe to retry after a failure.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from siltworks.control.manifest import build_manifest_entries
from siltworks.errors import ConfigurationError
from siltworks.functions.cursors import cursor_literal
from siltworks.functions.dates import clock_time
from siltworks.operators.extract import compute_cursor
from siltworks.operators.merge import snapshot_actions
from siltworks.operators.scd import POLLED_AT
from siltworks.plans import transform
from siltworks.plans.ingestion import (
    PollSettings,
    by_destination,
    quarantine_unsequenced,
)
from siltworks.runtime import empty_table, materialize, run_concurrently
from siltworks.sales.gold import GOLD_TABLES, GoldTable
from siltworks.sources.base import Source, SourceTable
from siltworks.sources.folder import ExportedTable
from siltworks.tables.bronze import added_columns
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverSpec, SilverTable
from siltworks.tables.stored import StoredTable


@dataclass(frozen=True)
class RepairSettings:
    """Options for a snapshot repair.

    SCD type 2 tables close deleted keys at `taken_at`. If it is unset or the driving column is a counter, they use the
    snapshot's maximum driving value instead.

    An empty source table is rejected unless `allow_empty` is set, as it usually means a fault, not a real deletion.
    """

    taken_at: datetime | None = None
    allow_empty: bool = False


@dataclass(frozen=True)
class RepairReport:
    """Counts of keys whose current row was inserted, updated or deleted."""

    table_name: str
    inserted: int
    updated: int
    deleted: int


@dataclass(frozen=True)
class RepairResult:
    """Reports, silver tables and skip reasons by destination, plus the gold tables from before the repair."""

    reports: dict[str, RepairReport]
    silvers: dict[str, SilverTable]
    skipped: dict[str, str]
    earlier_gold: dict[str, StoredTable]


def run_repair(
    lake: Lake,
    source: Source,
    settings: RepairSettings = RepairSettings(),
    as_of: date | None = None,
    control: DataFrame | None = None,
    only: Collection[str] | None = None,
    gold_tables: Sequence[GoldTable] = GOLD_TABLES,
) -> RepairResult:
    """Refresh silver and gold from bronze, reconcile current silver rows with the source, then refresh gold again.

    Applies the deletes, missed rows and silent updates that polling cannot detect, for all enabled destinations or
    those in `only`. The source row takes precedence even if it is older, in which case SCD type 2 tables drop the
    versions that the source reverted. Keys whose source row has a null driving value are left unchanged.
    """
    control = lake.read_control() if control is None else control
    entries = by_destination(build_manifest_entries(control))
    source_tables = {}

    def get_skip_reason(name: str, spec: SilverSpec) -> str | None:
        addresses = {source.address(entry) for entry in entries[name]}
        source_tables[name] = source.table(*addresses) if len(addresses) == 1 else None
        if source_tables[name] is None:
            return "its control rows do not name one existing source table"
        bronze_reason = (
            transform.bronze_obstacle(lake, name, spec)
            if lake.landing(name).exists
            else None
        )
        return (
            transform.check_missing_columns(
                "the source", source_tables[name].columns, spec
            )
            or bronze_reason
        )

    specs, skip_reasons = transform.resolve_specs(control, get_skip_reason)
    silvers = {
        name: lake.silver(name, specs[name])
        for name in _select_destinations(specs, skip_reasons, only)
    }
    for name, silver in silvers.items():
        if not lake.landing(name).exists:
            empty_df = _read_bronze(lake, name, source_tables[name].scan())
            silver.prepare_for(empty_df)
            silver.finish_rebuild(empty_df)
    gold_inputs = (
        transform.run_transform(lake, as_of, control, gold_tables=()).silvers | silvers
    )
    gold_reports = transform.run_gold(lake, gold_tables, gold_inputs, as_of)
    earlier_gold = {
        r.table_name: lake.gold(r.table_name)
        for r in gold_reports
        if r.status != transform.SKIPPED
    }

    jobs = (
        partial(_repair_table, lake, name, silver, source_tables[name], settings)
        for name, silver in silvers.items()
    )
    reports = dict(zip(silvers, run_concurrently(lake.spark, jobs)))
    transform.run_gold(lake, gold_tables, gold_inputs, as_of)
    return RepairResult(reports, silvers, skip_reasons, earlier_gold)


def roll_back_polls(
    lake: Lake,
    destinations: Collection[str],
    since: datetime,
    until: datetime,
    as_of: date | None = None,
    control: DataFrame | None = None,
    gold_tables: Sequence[GoldTable] = GOLD_TABLES,
) -> dict[str, DataFrame]:
    """Roll back the polls from `since` (inclusive) to `until` (exclusive) in silver and gold.

    Rows also ingested by other polls are retained. Returns the signed change rows for each silver table.
    """
    control = lake.read_control() if control is None else control
    names = _select_destinations(*transform.runnable_specs(lake, control), destinations)
    silvers = transform.run_transform(lake, as_of, control, gold_tables=()).silvers

    def roll_back_table(name: str) -> DataFrame:
        changes = silvers[name].withdraw(lake.landing(name).read(), since, until)
        lake.publish(f"silver_{name}", silvers[name].stored())
        return changes

    changes = dict(
        zip(
            names,
            run_concurrently(
                lake.spark, (partial(roll_back_table, name) for name in names)
            ),
        )
    )
    transform.run_gold(lake, gold_tables, silvers, as_of)
    return changes


def _select_destinations(
    specs: Mapping[str, SilverSpec],
    skip_reasons: Mapping[str, str],
    only: Collection[str] | None,
) -> list[str]:
    for name in only or ():
        if name not in specs:
            raise ConfigurationError(
                f"Cannot correct {name}: {skip_reasons.get(name, 'it has no control row')}."
            )
    return [name for name in specs if only is None or name in only]


def _repair_table(
    lake: Lake,
    name: str,
    silver: SilverTable,
    table: SourceTable,
    settings: RepairSettings,
) -> RepairReport:
    snapshot, metrics = materialize(table.scan())
    if not metrics["rows"] and not settings.allow_empty:
        raise ConfigurationError(
            f"The source of {name} is empty; refusing to delete every silver row."
        )
    driving_column = silver.versioning.sequence
    poll_settings = PollSettings(polled_at=settings.taken_at)
    quarantine_unsequenced(
        ExportedTable(snapshot),
        lake.source_quarantine(name),
        driving_column,
        poll_settings,
    )

    current = silver.current()
    bronze = _read_bronze(lake, name, snapshot)
    added_columns(current.schema, snapshot.schema)
    action_counts = {
        action: F.count_if(F.col("action") == action)
        for action in ("insert", "update", "delete")
    }
    changes, metrics = materialize(
        snapshot_actions(current, snapshot, silver.versioning), **action_counts
    )
    if metrics["rows"]:
        deleted_at = _deletion_watermark(snapshot, driving_column, settings.taken_at)
        silver.corrections.record_repairs(
            changes, compute_cursor(bronze, POLLED_AT), deleted_at
        )
        silver.restate(bronze, changes.select("row.*"))
    lake.publish(f"silver_{name}", silver.stored())
    return RepairReport(
        f"silver_{name}", *(metrics[action] for action in action_counts)
    )


def _read_bronze(lake: Lake, name: str, source_df: DataFrame) -> DataFrame:
    """Read a destination's bronze table, or return an empty DataFrame if it has never been polled."""
    if lake.landing(name).exists:
        return lake.landing(name).read()
    return empty_table(
        lake.spark, StructType([*source_df.schema]).add(POLLED_AT, TimestampNTZType())
    )


def _deletion_watermark(
    snapshot: DataFrame, driving_column: str, taken_at: datetime | None
) -> Column:
    """Return the source's high watermark at snapshot time, as a value comparable to the driving column."""
    match snapshot.schema[driving_column].dataType:
        case TimestampType() if taken_at:
            return F.lit(taken_at.replace(tzinfo=UTC))
        case TimestampNTZType() | DateType() if taken_at:
            return clock_time(taken_at)
    return cursor_literal(compute_cursor(snapshot, driving_column))
