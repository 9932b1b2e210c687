"""Test that jobs can be safely rerun against an existing lake."""

from datetime import date

import pytest

from siltworks.jobs import extraction, gold, history
from siltworks.streaming.replay import split_by_poll_time
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "job",
    [extraction.lookback_repoll, extraction.incremental_extract_rowversion],
    ids=lambda job: job.__name__,
)
def test_repeated_poll_ingests_no_rows(spark, awkward_dir, lake, job):
    assert collect_rows(job(spark, awkward_dir, lake))
    assert_rows_equal(job(spark, awkward_dir, lake), [])


def test_change_feed_appends_only_unprocessed_polls(spark, awkward_dir, lake, tmp_path):
    first_half_df = spark.read.parquet(f"{awkward_dir}/bronze_orders.parquet").filter(
        "polled_at < '2024-07-01'"
    )
    first_half_df.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    initial_files = history.silver_change_feed(spark, str(tmp_path), lake).inputFiles()
    feed_df = history.silver_change_feed(spark, awkward_dir, lake)
    assert set(initial_files) < set(feed_df.inputFiles())
    assert_rows_equal(
        feed_df, collect_rows(history.silver_change_feed(spark, awkward_dir))
    )


def test_incremental_change_feed_requires_only_new_bronze_polls(
    spark, awkward_dir, lake, tmp_path
):
    bronze_df = spark.read.parquet(f"{awkward_dir}/bronze_orders.parquet")
    for i, polls_df in enumerate(
        split_by_poll_time(
            bronze_df, [date(2024, 7, 1), date(2024, 10, 1), date(2024, 12, 1)]
        )
    ):
        polls_df.write.parquet(f"{tmp_path}/{i}/bronze_orders.parquet")
        feed_df = history.silver_change_feed(spark, f"{tmp_path}/{i}", lake)
    assert_rows_equal(
        feed_df, collect_rows(history.silver_change_feed(spark, awkward_dir))
    )
    assert set(
        history.silver_change_feed(spark, awkward_dir, lake).inputFiles()
    ) == set(feed_df.inputFiles())


def test_single_day_backfill_rewrites_only_that_partition(spark, awkward_dir, lake):
    day = date(2024, 10, 31)
    full_df = gold.gold_daily_volume_backfill(spark, awkward_dir, lake)
    rerun_df = gold.gold_daily_volume_backfill(spark, awkward_dir, lake, days=[day])
    assert_rows_equal(rerun_df, collect_rows(full_df))
    rewritten_df = spark.read.parquet(
        *set(rerun_df.inputFiles()) - set(full_df.inputFiles())
    )
    assert_rows_equal(rewritten_df.select("as_of").distinct(), [(day,)])
