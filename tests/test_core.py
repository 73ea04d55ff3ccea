"""Tests that the skew-safe operators match standard Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from stallkeeper.operators.core.graph import connected_components
from stallkeeper.operators.core.joins import (
    fits_broadcast,
    semi_join,
    lookup_join,
    prefilter_by_keys,
    filter_new_keys,
)
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import (
    NextNonNull,
    RowNumber,
    PreviousNonNull,
    RunningSum,
    scan,
    with_serial_ids,
)
from stallkeeper.operators.core.slices import SLICE, slice_groups
from tests.shop import values
from tests.tuning import session_setting, shuffled_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the keys are `hot`, a few keys are null, and most values are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 11 > 0, (row_id % 997).cast("string")
    )
    return spark.range(0, num_rows, 1, 32).select(
        "id", key.alias("key"), when(F.hash(row_id) % 150 == 0, row_id).alias("value")
    )


def largest_task_share(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def many_tasks(spark):
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("count", [0, 1, 3000])
def test_scan_matches_window_functions(spark, many_tasks, by, count):
    df = make_skewed_df(spark, count)
    order_by = [nullif(col("id") % 7, lit(3)), col("id")]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    result_df = scan(
        df,
        by,
        order_by,
        position=RowNumber(),
        so_far=RunningSum("value"),
        before=PreviousNonNull("value"),
        after=NextNonNull("value"),
    )
    assert values(result_df) == values(expected_df)


def test_hot_key_is_sliced_evenly_despite_identical_timestamps(spark, many_tasks):
    df = make_skewed_df(spark, 60_000).withColumn(
        "at", timestamp_seconds(col("id") % 3)
    )
    sliced = slice_groups(df, ["key"], ["at", "id"])
    assert max(values(sliced.rows.groupBy(SLICE).count(), "count")) < 60_000 / 25
    assert sliced.rows_of_cut_groups().select("key", SLICE).distinct().count() <= 2 * 64


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_data_plans, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert values(lookup_join(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, many_tasks):
    df = make_skewed_df(spark, 300_000).select("key")
    lookup_df = df.groupBy("key").count().withColumnRenamed("count", "rows")
    assert largest_task_share(df.join(lookup_df, "key")) > 0.33
    assert largest_task_share(lookup_join(df, lookup_df, "key")) < 0.12


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_prefilters_large_table_by_small_batch_keys(spark):
    stored_df = spark.range(5_000_000)
    incoming_df = spark.range(4_999_998, 5_000_002)
    assert fits_broadcast(incoming_df) and not fits_broadcast(stored_df)
    assert prefilter_by_keys(stored_df, incoming_df, "id").count() == 2
    assert values(filter_new_keys(incoming_df, stored_df, "id"), "id") == [
        5_000_000,
        5_000_001,
    ]


@pytest.mark.parametrize("key", ["id", "concat(400000000 + id, '-A')"])
def test_semi_join_skips_files_between_old_and_recent_keys(spark, tmp_path, key):
    spark.range(0, 80_000, 1, 8).selectExpr("id", f"{key} AS key").write.parquet(
        str(tmp_path / "log")
    )
    keys_df = (
        spark.range(79_900, 80_100).union(spark.range(1, 2)).selectExpr(f"{key} AS key")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10000"):
        result_df = semi_join(spark.read.parquet(str(tmp_path / "log")), keys_df, "key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert [row_id for _, row_id in values(result_df)] == [
            1,
            *range(79_900, 80_000),
        ]
    file_scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert file_scan.metrics().apply("numOutputRows").value() <= 20_000


@pytest.mark.parametrize("key", ["id", "concat(400000000 + id, '-A')"])
def test_semi_join_computes_key_ranges_without_shuffling_keys(spark, key):
    stored_df = spark.range(0, 1_000_000, 1, 4).selectExpr(
        "id AS number", f"{key} AS key"
    )
    keys_df = spark.range(900_000, 1_000_000, 5, 4).selectExpr(f"{key} AS key")
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "1m"
    ), shuffled_rows(spark) as shuffle_counts:
        result_df = semi_join(stored_df, keys_df, "key")
    assert 0 < sum(shuffle_counts) <= 200
    assert values(result_df, "number") == list(range(900_000, 1_000_000, 5))


@pytest.mark.parametrize(
    "key",
    [
        "nullif(id - 1000, 0)",
        "timestamp_seconds(id * 3600)",
        "concat(repeat('same ', 5), id)",
        "elt(int(id % 4) + 1, '', null, concat('顧客', id), concat(id, '😀'))",
        "string(null)",
    ],
)
def test_range_filter_keeps_all_matches_for_edge_case_and_duplicate_keys(spark, key):
    stored_df = spark.range(20_000).selectExpr("id", f"{key} AS key")
    keys_df = (
        spark.range(0, 2000, 25)
        .union(spark.range(0, 2000, 50))
        .selectExpr(f"{key} AS key")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10000"):
        assert fits_broadcast(keys_df) and not fits_broadcast(stored_df)
        result_df = semi_join(stored_df, keys_df, "key")
    assert values(result_df, "id") == values(
        stored_df.join(keys_df, "key", "left_semi"), "id"
    )


def test_first_per_key_deduplicates_before_shuffle(spark, capsys):
    first_per_key(make_skewed_df(spark, 100), "key", "id").explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_serial_ids_match_for_small_and_large_input_plans(spark):
    df = make_skewed_df(spark, 500).select("id")
    existing_ids_df = spark.range(41).toDF("serial")
    expected = [(row_id, 540 - row_id) for row_id in range(500)]
    assert (
        values(with_serial_ids(df, "serial", [-col("id")], existing_ids_df)) == expected
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            values(with_serial_ids(df, "serial", [-col("id")], existing_ids_df))
            == expected
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(
            connected_components(
                spark.createDataFrame(edges, "one int, other int"), "one", "other"
            )
        )
        == expected
    )
