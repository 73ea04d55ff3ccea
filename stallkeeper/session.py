"""Spark session configuration, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.sources import filesystem

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    **_ROCKSDB_STATE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("stallkeeper")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def build_keyed_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark` and the RocksDB state store, which map state and timers require."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | _ROCKSDB_STATE_SETTINGS).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    return filesystem.TemporaryFolder(spark, _get_scratch_root(spark)).location


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for one table, valid until the enclosing `scratch_scope` or the application exits."""
    return f"{_scope.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's `materialize` output on exit, so long-running streams do not accumulate scratch data."""
    folder = filesystem.TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, path: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back with `spark`, which defaults to their own session.

    This truncates the lineage, so a DataFrame used by several downstream steps is computed once and survives
    executor loss. It also gives the optimizer accurate size statistics. To keep a result beyond a
    `scratch_scope`, pass a `path` obtained from `new_scratch_path` outside that scope.
    """
    spark = spark or rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
