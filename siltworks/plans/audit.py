"""Data quality checks for bronze tables. The control table supplies each table's keys and sequence column."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.errors import MissingTableError
from siltworks.functions.dates import utc_now
from siltworks.operators.scd import Versioning
from siltworks.plans.transform import runnable_specs
from siltworks.quality import consistency, landing, profiles
from siltworks.runtime import union_all
from siltworks.tables.lake import Lake

CHECKS: dict[str, Callable[[DataFrame, Versioning], DataFrame]] = {
    "freshness": lambda bronze, _: landing.freshness(bronze, utc_now().date()),
    "volume": lambda bronze, _: landing.volume_anomalies(bronze),
    "columns": lambda bronze, _: profiles.profile_columns(bronze),
    "balance": consistency.row_balance,
}


def run_audit(lake: Lake, check_name: str) -> DataFrame:
    """Run one of `CHECKS` for every runnable destination and union the results, adding a `table_name` column."""
    specs, _ = runnable_specs(lake, lake.read_control())
    if not specs:
        raise MissingTableError("No enabled destination has a bronze table to check.")

    def check_table(name: str) -> DataFrame:
        results = CHECKS[check_name](lake.landing(name).read(), specs[name].versioning)
        return results.select(F.lit(f"bronze_{name}").alias("table_name"), "*")

    return union_all(map(check_table, specs))
