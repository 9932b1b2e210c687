"""Metadata-driven transform: build one silver table per enabled control row, then the gold tables."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from siltworks.errors import ConfigurationError
from siltworks.functions.dates import today
from siltworks.operators.scd import Versioning
from siltworks.runtime import run_concurrently
from siltworks.sales.gold import GOLD_TABLES, GoldTable
from siltworks.streaming.silver import refresh_silver
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverSpec, SilverTable
from siltworks.tables.stored import StoredTable

logger = logging.getLogger(__name__)

REFRESHED = "refreshed"
UNCHANGED = "unchanged"
SKIPPED = "skipped"


@dataclass(frozen=True)
class TableReport:
    """Outcome of a run for one silver or gold table.

    A gold table is unchanged if neither its inputs nor its date window changed. `rows_read` is the number of bronze
    rows a silver table processed. `row_count` is the table's total row count, unless it was skipped.
    """

    table_name: str
    status: str
    rows_read: int = 0
    row_count: int | None = None
    reason: str | None = None


@dataclass(frozen=True)
class TransformResult:
    """Reports for all silver and gold tables, plus the refreshed silver tables keyed by destination."""

    reports: list[TableReport]
    silvers: dict[str, SilverTable]

    @property
    def up_to_date(self) -> list[str]:
        return [
            report.table_name for report in self.reports if report.status != SKIPPED
        ]


def runnable_specs(
    lake: Lake, control: DataFrame
) -> tuple[dict[str, SilverSpec], dict[str, str]]:
    """Return silver specs for the runnable destinations and skip reasons for the rest."""
    return resolve_specs(control, partial(bronze_obstacle, lake))


def resolve_specs(
    control: DataFrame, get_skip_reason: Callable[[str, SilverSpec], str | None]
) -> tuple[dict[str, SilverSpec], dict[str, str]]:
    """Return silver specs and skip reasons, applying `get_skip_reason` to destinations with valid control rows."""
    requested_specs: dict[str, set[SilverSpec]] = defaultdict(set)
    for row in control.select(
        "destination_table", "enabled", "primary_keys", "driving_column", "scd_type"
    ).collect():
        spec = SilverSpec(
            Versioning(tuple(row.primary_keys), row.driving_column), row.scd_type
        )
        requested_specs[row.destination_table] |= {spec} if row.enabled else set()

    specs, skip_reasons = {}, {}
    for name, candidates in sorted(requested_specs.items()):
        if reason := _control_skip_reason(candidates) or get_skip_reason(
            name, *candidates
        ):
            skip_reasons[name] = reason
        else:
            specs[name] = candidates.pop().without_repeated_keys()
    return specs, skip_reasons


def bronze_obstacle(lake: Lake, name: str, spec: SilverSpec) -> str | None:
    landing = lake.landing(name)
    return (
        check_missing_columns("bronze", landing.schema.names, spec)
        if landing.exists
        else "it has no bronze table"
    )


def check_missing_columns(
    table_label: str, columns: Collection[str], spec: SilverSpec
) -> str | None:
    missing = [
        repr(name) for name in spec.versioning.version_columns if name not in columns
    ]
    return f"{table_label} lacks the columns {', '.join(missing)}" if missing else None


def run_transform(
    lake: Lake,
    as_of: date | None = None,
    control: DataFrame | None = None,
    only: Collection[str] | None = None,
    rebuild: Collection[str] = (),
    gold_tables: Sequence[GoldTable] = GOLD_TABLES,
) -> TransformResult:
    """Stream new bronze rows into the silver tables concurrently, then refresh gold once all have succeeded.

    The control table is reloaded unless `control` is given. `only` limits the run to the listed destinations. Silver
    tables in `rebuild` get a full refresh from bronze; gold tables in it are recomputed even if nothing changed.
    """
    specs, skip_reasons = runnable_specs(
        lake, lake.read_control() if control is None else control
    )
    silvers = {
        name: lake.silver(name, spec)
        for name, spec in specs.items()
        if only is None or name in only
    }
    skip_reasons |= {
        name: "it is not part of this run" for name in specs if name not in silvers
    }
    skipped = [_skip(f"silver_{name}", reason) for name, reason in skip_reasons.items()]

    if unknown := sorted(
        set(rebuild).difference(silvers, (table.name for table in gold_tables))
    ):
        raise ConfigurationError(
            f"Only tables that run can be rebuilt, and {', '.join(unknown)} would not."
        )
    for name in silvers.keys() & set(rebuild):
        silvers[name].request_rebuild()

    reports = run_concurrently(
        lake.spark,
        (partial(_run_flow, lake, name, table) for name, table in silvers.items()),
    )
    return TransformResult(
        reports + run_gold(lake, gold_tables, silvers, as_of, rebuild) + skipped,
        silvers,
    )


def run_gold(
    lake: Lake,
    tables: Sequence[GoldTable],
    silvers: Mapping[str, SilverTable],
    as_of: date | None,
    rebuild: Collection[str] = (),
) -> list[TableReport]:
    """Concurrently refresh the gold tables whose inputs are all in `silvers`."""
    as_of = as_of or today(lake.spark)

    def refresh_if_needed(table: GoldTable) -> TableReport:
        if missing := [
            f"silver_{name}" for name in table.inputs if name not in silvers
        ]:
            return _skip(table.name, f"{' and '.join(missing)} did not run")
        stored = lake.gold(table.name)
        if table.name not in rebuild and stored.properties.get(
            "built_from"
        ) == _gold_dependencies(table, silvers, as_of):
            lake.publish(table.name, stored)
            return TableReport(table.name, UNCHANGED, row_count=stored.row_count)
        stored = refresh_gold(lake, table, silvers, as_of)
        logger.info("%s now has %d rows.", table.name, stored.row_count)
        return TableReport(table.name, REFRESHED, row_count=stored.row_count)

    return run_concurrently(
        lake.spark, (partial(refresh_if_needed, table) for table in tables)
    )


def refresh_gold(
    lake: Lake,
    table: GoldTable,
    silvers: Mapping[str, SilverTable],
    as_of: date | None = None,
) -> StoredTable:
    """Recompute a gold table from the current rows stored in silver and overwrite it. `as_of` defaults to today."""
    as_of = as_of or (today(lake.spark) if table.has_window else None)
    built_from = _gold_dependencies(table, silvers, as_of)
    stored = lake.gold(table.name).replace(
        table.build(silvers, as_of), comment=table.comment, built_from=built_from
    )
    lake.publish(table.name, stored)
    return stored


def _run_flow(lake: Lake, name: str, silver: SilverTable) -> TableReport:
    """Refresh and publish one silver table from its destination's current and previous bronze tables."""
    rows_read = refresh_silver(lake.landing(name), silver)
    stored = silver.stored()
    lake.publish(f"silver_{name}", stored)
    logger.info("silver_%s took in %d rows.", name, rows_read)
    return TableReport(f"silver_{name}", REFRESHED, rows_read, stored.row_count)


def _gold_dependencies(
    table: GoldTable, silvers: Mapping[str, SilverTable], as_of: date | None
) -> list[str | None]:
    """Return the window date and each input's last write, which together determine a gold table's contents."""
    window_date = as_of.isoformat() if table.has_window else None
    return [window_date, *(silvers[name].stored().last_write for name in table.inputs)]


def _control_skip_reason(candidates: Collection[SilverSpec]) -> str | None:
    if len(candidates) != 1:
        return "its enabled control rows disagree" if candidates else "it is disabled"
    [spec] = candidates
    if not spec.versioning.keys:
        return "it has no primary keys"
    return (
        None
        if spec.scd_type in (1, 2)
        else f"scd_type {spec.scd_type} is neither 1 nor 2"
    )


def _skip(table_name: str, reason: str) -> TableReport:
    logger.info("%s is skipped: %s.", table_name, reason)
    return TableReport(table_name, SKIPPED, reason=reason)
