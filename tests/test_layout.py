"""Test that the storage layout enables partition pruning and data skipping for date and key filters."""

import re
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.functions import col

from stallkeeper.plans import upkeep
from stallkeeper.plans.jobs import repeatable_job
from tests.shop import NOW, values
from tests.tuning import get_executed_plan, count_scanned_rows, session_setting


def append(shop, table, df):
    @repeatable_job
    def append_rows(run):
        run.append(table, df)

    append_rows(shop.warehouse, NOW)


def events(spark, count):
    """Generate shuffled status events, one per minute from the Unix epoch. The first has a null timestamp."""
    columns = (
        "id AS history_id",
        "'A' AS order_id",
        "'accepted' AS status",
        "'' AS notes",
    )
    columns += ("NULL AS delivered_id", "NULL AS job")
    return (
        spark.range(count)
        .repartition(3)
        .selectExpr(*columns, "timestamp_seconds(nullif(id, 0) * 60) AS changed_at")
    )


def test_history_is_partitioned_by_utc_day_and_time_filter_scans_only_matching_days(
    spark, shop
):
    with session_setting(spark, "spark.sql.session.timeZone", "America/Toronto"):
        append(shop, "order_status_history", events(spark, 3 * 1440))
    history_df = shop.warehouse.read("order_status_history")
    days = ["1970-01-01", "1970-01-02", "1970-01-03", "__HIVE_DEFAULT_PARTITION__"]
    assert {Path(file).parent.name for file in history_df.inputFiles()} == {
        f"day={day}" for day in days
    }
    assert (
        count_scanned_rows(
            history_df.filter(col("changed_at") >= datetime(1970, 1, 3, tzinfo=UTC))
        )
        == 1440
    )
    upkeep.compact_table(shop.warehouse, NOW, table="order_status_history")
    assert sorted(
        values(shop.warehouse.read("order_status_history"), "history_id")
    ) == list(range(3 * 1440))


def test_time_range_read_prunes_day_partitions_across_runs(spark, shop):
    for _ in range(2):
        append(shop, "order_status_history", events(spark, 4 * 1440))
    noon, evening = (datetime(1970, 1, 2, hour, tzinfo=UTC) for hour in (12, 18))
    period_df = shop.warehouse.read("order_status_history", since=noon, until=evening)
    assert re.search(
        r"PartitionFilters: \[[^\]]*day#\d+ >= 1970-01-02[^\]]*day#\d+ <= 1970-01-02",
        get_executed_plan(period_df),
    )
    assert values(period_df, "history_id") == sorted([*range(36 * 60, 42 * 60)] * 2)
    undated_df = shop.warehouse.read("order_status_history", since=NOW)
    assert (
        values(undated_df, "history_id") == [0, 0]
        and count_scanned_rows(undated_df) == 2
    )


def test_partitioned_table_is_readable_after_empty_append(spark, shop):
    append(shop, "order_status_history", events(spark, 0))
    assert shop.table("order_status_history") == []


def test_compaction_reduces_rows_scanned_by_key_range_filter(spark, shop):
    ids_df = spark.range(200_000).repartition(20)
    columns = (
        "concat(400000000 + id, '-A') AS order_id",
        "'accepted' AS status",
        "now() AS changed_at",
    )
    append(shop, "current_status", ids_df.selectExpr(*columns, "id AS history_id"))
    key_filter = col("order_id").between("400110000-A", "400110009-A")
    assert (
        count_scanned_rows(shop.warehouse.read("current_status").filter(key_filter))
        >= 50_000
    )
    upkeep.compact_table(shop.warehouse, NOW, table="current_status")
    assert (
        10
        <= count_scanned_rows(shop.warehouse.read("current_status").filter(key_filter))
        <= 20_000
    )
