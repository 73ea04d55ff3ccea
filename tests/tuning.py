"""Making a few rows take the plans that are meant for many, and looking at those plans."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

from stallkeeper.operators.core import joins


@contextmanager
def session_setting(spark, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def plans_for_large_data(spark) -> Iterator[None]:
    """Nothing counts as small enough to broadcast, and every uneven key counts as hot."""
    with (
        mock.patch.multiple(
            joins, _SAMPLE_SHARE=1.0, _FEWEST_SAMPLED_ROWS_OF_A_HOT_KEY=1
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(rows: DataFrame, folder: str = "") -> int:
    """How many rows the Parquet scans of a folder hand to Spark, after they have skipped what they can."""
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        rows = rows.select("*")
        rows.collect()
        leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    own = (
        scan
        for scan in scans
        if "FileScan" in scan.toString() and folder in scan.toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in own)


@contextmanager
def shuffled_rows(spark) -> Iterator[list[int]]:
    """How many rows each shuffle moves, of everything that is fetched inside the block."""
    counts, frame = [], type(spark.range(0))

    def record_shuffles(step) -> None:
        if step.metrics().contains("shuffleRecordsWritten"):
            counts.append(step.metrics().apply("shuffleRecordsWritten").value())
        for index in range(step.children().size()):
            record_shuffles(step.children().apply(index))

    def recording(fetch: Callable) -> Callable:
        def fetch_and_record(rows: DataFrame):
            fetched = fetch(rows)
            record_shuffles(rows._jdf.queryExecution().executedPlan())
            return fetched

        return fetch_and_record

    with (
        mock.patch.multiple(
            frame, collect=recording(frame.collect), toArrow=recording(frame.toArrow)
        ),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield counts


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """The physical plan of everything that is written inside the block."""
    plans, start_writer = [], DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, rows: DataFrame) -> None:
        plans.append(get_executed_plan(rows))
        start_writer(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans
