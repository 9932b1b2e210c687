"""Staged backfill of a lake from an existing archive of polled rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.dates import clock_time
from siltworks.operators.scd import POLLED_AT


def split_by_poll_time(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows into consecutive loads by poll time: one before each ascending cutoff, plus one for the rest."""
    loads = []
    for cutoff in map(clock_time, cutoffs):
        loads.append(df.filter(F.col(POLLED_AT) < cutoff))
        df = df.filter(F.col(POLLED_AT) >= cutoff)
    return [*loads, df]
