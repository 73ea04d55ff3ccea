"""Helpers for running streams with exactly-once writes.

Each micro-batch is one warehouse run, identified by its batch ID. Spark checkpoints its progress
only after the run is committed. If the query stops in between and replays the batch, the warehouse
detects the committed run and skips the write.
"""

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.plans.inputs import read_appended_rows
from stallkeeper.session import materialize, scratch_scope, build_keyed_state_session
from stallkeeper.sources import filesystem
from stallkeeper.sources.files import null_column_exprs
from stallkeeper.sources.schemas import TABLES
from stallkeeper.sources.warehouse import Run, Warehouse

_log = logging.getLogger(__name__)

_TICK_COLUMN = "_tick"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data and stops.

    `every` is a processing-time interval, such as "1 minute", that keeps it running. `as_of` overrides the wall clock.
    """

    every: str | None = None
    files_per_batch: int | None = None
    as_of: datetime | None = None

    def now(self) -> datetime:
        return self.as_of or datetime.now(UTC)


@dataclass(frozen=True)
class StateInput:
    """The input of a stateful stream: `prepare` transforms each micro-batch of `table` into rows matching `schema`."""

    table: str
    schema: str
    prepare: Callable[[Run, DataFrame], DataFrame]


def start_upsert_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    table: str,
    pace: Pace,
    output_mode: str = "update",
) -> StreamingQuery:
    """Upsert each micro-batch emitted by a stateful stream, such as an aggregation, into `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Materialize even on a replay: a stream commits its state only when its output is fully consumed.
            updates_df = materialize(batch_df, warehouse.spark)
            if not updates_df.isEmpty():
                warehouse.execute(
                    name,
                    f"batch {batch_id}",
                    pace.now(),
                    lambda run: run.upsert(table, updates_df),
                )

    return _start_query(warehouse, name, stream_df, process_batch, pace, output_mode)


def start_stateful_stream(
    warehouse: Warehouse,
    name: str,
    state_input: StateInput,
    transform_fn: Callable[[DataFrame], DataFrame],
    table: str,
    pace: Pace,
) -> StreamingQuery:
    """Apply the stateful `transform_fn` to `state_input` and upsert its output into `table`.

    This chains two queries. The first writes the prepared input to a staging folder. It operates on whole batches,
    so it can pre-aggregate hot keys, join against the current tables and include rows written by jobs. After a
    crash it may write a batch twice, so `transform_fn` must deduplicate its input.
    """
    staging_path = warehouse.path(f"inboxes/{name}")
    filesystem.make_folder(warehouse.spark, staging_path)

    def stage_batch(run: Run, df: DataFrame) -> None:
        state_input.prepare(run, df).write.parquet(staging_path, mode="append")

    upstream_query = start_table_stream(
        warehouse, f"{name}_feed", state_input.table, lambda df: df, stage_batch, pace
    )
    try:
        if not pace.every:
            upstream_query.awaitTermination()
        reader = build_keyed_state_session(warehouse.spark).readStream.schema(
            state_input.schema
        )
        read_options = (
            {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
        )
        updates_df = transform_fn(reader.options(**read_options).parquet(staging_path))
        return _ChainedQuery(
            start_upsert_stream(warehouse, name, updates_df, table, pace, "append"),
            upstream_query,
        )
    except BaseException:
        upstream_query.stop()
        raise


def with_clock_watermark(df: DataFrame, pace: Pace) -> DataFrame:
    """Advance the watermark with the clock, so that event-time timers fire without any row being dropped as late.

    Each trigger adds one all-null row.
    """
    clock = timestamp_literal(pace.as_of) if pace.as_of else current_timestamp()
    ticks = (
        _read_tick_stream(df.sparkSession)
        .withColumn(_TICK_COLUMN, clock)
        .withWatermark(_TICK_COLUMN, "0 seconds")
        .drop(_TICK_COLUMN)
    )
    return df.unionByName(ticks, allowMissingColumns=True)


def start_table_stream(
    warehouse: Warehouse,
    name: str,
    table: str,
    prepare_fn: Callable[[DataFrame], DataFrame],
    write_fn: Callable[[Run, DataFrame], None],
    pace: Pace,
) -> StreamingQuery:
    """Call `write_fn` with a table's new rows, both from source files and from job appends.

    `prepare_fn` filters or aggregates the rows first. One tick row per trigger forces Spark to run a micro-batch
    even when no source file has arrived.
    """

    def process_new_rows(run: Run, batch_df: DataFrame) -> None:
        source_df = run.start.as_numbered(
            table, batch_df.filter(col(_TICK_COLUMN).isNull()).drop(_TICK_COLUMN)
        )
        prepared_df = materialize(
            prepare_fn(read_appended_rows(run, table).unionByName(source_df))
        )
        if not prepared_df.isEmpty():
            write_fn(run, prepared_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.execute(
            name,
            f"batch {batch_id}",
            pace.now(),
            lambda run: process_new_rows(run, batch_df),
        )

    stream_df = _read_tick_stream(warehouse.spark).selectExpr(
        _TICK_COLUMN, *null_column_exprs(TABLES[table])
    )
    if warehouse.source.has(table):
        file_stream_df = warehouse.source.read_stream(table, pace.files_per_batch)
        stream_df = stream_df.unionByName(file_stream_df, allowMissingColumns=True)
    else:
        _log.warning(
            "%s does not exist; following only what jobs append",
            warehouse.source.location(table),
        )
    return _start_query(warehouse, name, stream_df, process_batch, pace, "update")


class _ChainedQuery(StreamingQuery):
    """A streaming query that stops and fails together with its upstream query."""

    def __init__(self, query: StreamingQuery, upstream_query: StreamingQuery):
        super().__init__(query._jsq)
        self._feeder = upstream_query

    @property
    def isActive(self) -> bool:
        return super().isActive and not self._feeder.exception()

    def exception(self) -> Exception | None:
        return super().exception() or self._feeder.exception()

    def stop(self) -> None:
        self._feeder.stop()
        super().stop()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        deadline = time.monotonic() + (timeout or math.inf)
        while self.isActive:
            if time.monotonic() > deadline:
                return False
            time.sleep(0.05)
        self.stop()
        if error := self.exception():
            raise error
        return True


def _read_tick_stream(spark: SparkSession) -> DataFrame:
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_df.select(col("value").alias(_TICK_COLUMN))


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    pace: Pace,
    output_mode: str,
) -> StreamingQuery:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(batch_fn)
        .start()
    )
