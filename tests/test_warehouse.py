"""Tests for atomic commits, idempotent reruns and non-destructive writes in the warehouse."""

import random
import re
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col, explode, lit

from stallkeeper.plans import upkeep
from stallkeeper.plans.inputs import read_new_files, read_appended_rows
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.session import materialize, create_scratch_folder, scratch_scope
from stallkeeper.sources import filesystem
from stallkeeper.sources.tables import SourceTables
from stallkeeper.sources.warehouse import ConflictError, Warehouse
from tests.shop import LATER, NOW, values
from tests.tuning import get_executed_plan


def sessions(run, *order_ids):
    return run.spark.range(1).select(
        explode(lit(list(order_ids))).alias("order_id"), col("id").alias("event_id")
    )


@job
def add_sessions(run, order_id="A"):
    run.append("finalized_sessions", run.save_result(sessions(run, order_id)))


@repeatable_job
def set_notes(run, shipment_id, notes):
    updates_df = (
        run.read("shipments")
        .limit(1)
        .withColumns({"shipment_id": lit(shipment_id), "notes": lit(notes)})
    )
    run.upsert("shipments", updates_df)


def test_rerun_is_idempotent_and_returns_same_result(shop):
    assert values(add_sessions(shop.warehouse, NOW), "order_id") == ["A"]
    assert values(
        add_sessions(shop.warehouse, NOW.replace(tzinfo=None), order_id="A"), "order_id"
    ) == ["A"]
    add_sessions(shop.warehouse, NOW, order_id="B")
    add_sessions(shop.warehouse, LATER, order_id="B")
    assert shop.table("finalized_sessions", "order_id") == ["A", "B", "B"]


def test_rerun_is_idempotent_after_intervening_runs(shop):
    for run_time, order_id in ((NOW, "A"), (LATER, "B"), (NOW, "A")):
        assert values(
            add_sessions(shop.warehouse, run_time, order_id=order_id), "order_id"
        ) == [order_id]
    assert shop.table("finalized_sessions", "order_id") == ["A", "B"]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda text: filesystem.create_text_atomically(
                    spark, str(tmp_path / "commit"), text
                ),
                "abcdefgh",
            )
        )
    assert (
        created.count(True) == 1
        and filesystem.read_text(spark, str(tmp_path / "commit"))
        == "abcdefgh"[created.index(True)]
    )


def test_failed_write_commits_neither_tables_nor_cursors(shop):
    shop.land("reply_batch", [])

    @job
    def load(run, fail):
        run.append(
            "finalized_sessions",
            read_new_files(run, "reply_batch").withColumnsRenamed(
                {"kind": "order_id", "file_id": "event_id"}
            ),
        )
        run.append(
            "finalized_sessions",
            sessions(run, "B").withColumn("event_id", assert_true(lit(not fail))),
        )

    with pytest.raises(PySparkException):
        load(shop.warehouse, NOW, fail=True)
    assert shop.table("finalized_sessions") == []
    load(shop.warehouse, NOW, fail=False)
    load(shop.warehouse, LATER, fail=False)
    assert shop.table("finalized_sessions", "order_id") == ["B", "B", "reply_batch"]


def test_upsert_supersedes_only_affected_source_files(shop):
    shop.add("shipments", {"order_id": "A"}, {"order_id": "B"})
    shop.add("shipments", {"shipment_id": 7, "notes": "apart"})
    for shipment_id, notes in [(1, "first"), (1, "second"), (3, "new"), (3, "newer")]:
        set_notes(shop.warehouse, NOW, shipment_id=shipment_id, notes=notes)
    shop.add("shipments", {"shipment_id": 8, "notes": "later"})
    expected = [(1, "second"), (2, None), (3, "newer"), (7, "apart"), (8, "later")]
    assert shop.table("shipments", "shipment_id", "notes") == expected
    assert shop.warehouse.latest_commit().stored("shipments").superseded == [
        "part-00000.parquet"
    ]
    assert not re.search(
        "Join|Window|Exchange", get_executed_plan(shop.warehouse.read("shipments"))
    )
    assert values(shop.warehouse.source.read("shipments"), "notes") == [
        None,
        None,
        "apart",
        "later",
    ]


def test_random_upserts_appends_and_deletes_keep_key_ranges_disjoint_and_bounded(
    spark, shop
):
    @repeatable_job
    def apply_changes(run, upserted, retracted, appended):
        def to_df(entries):
            schema = "thread_id string, template int, message_id long"
            df = spark.createDataFrame(
                [(*key, value) for key, value in entries], schema
            )
            return df.selectExpr("*", "NULL AS due_at", "NULL AS state").coalesce(1)

        run.upsert(
            "reply_decisions",
            to_df(upserted.items()),
            to_df((key, None) for key in retracted),
        )
        run.append("reply_decisions", to_df(appended.items()))

    shop.warehouse.rows_per_range = 20
    rng, expected = random.Random(0), {}
    keys = [
        (thread_id, template)
        for thread_id in (None, "", "é", "😀", "\uffff", *map(str, range(60)))
        for template in (1, 2)
    ]
    for step, num_upserts in enumerate((15, 70, 3, 0, 40)):
        upserted, retracted = dict.fromkeys(
            rng.sample(keys, num_upserts), step
        ), rng.sample(keys, 25)
        appended = {(f"{step}-appended", 1): step}
        apply_changes(
            shop.warehouse,
            NOW,
            upserted=upserted,
            retracted=retracted,
            appended=appended,
        )
        expected = (
            {key: value for key, value in expected.items() if key not in retracted}
            | upserted
            | appended
        )
        actual = shop.table("reply_decisions", "thread_id", "template", "message_id")
        assert (
            len(actual) == len(expected)
            and {row[:2]: row[2] for row in actual} == expected
        )

    key_ranges = shop.warehouse.latest_commit().stored("reply_decisions").ranges
    ids_per_file = [
        pq.ParquetFile(shop.warehouse.path(key_range.file))
        .read()["thread_id"]
        .to_pylist()
        for key_range in key_ranges
    ]
    sort_keys = [
        (thread_id is not None, thread_id)
        for thread_ids in ids_per_file
        for thread_id in thread_ids
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and len(ids_per_file) > 3
        and max(map(len, ids_per_file)) <= 20
    )


def test_compaction_preserves_rows_and_earlier_commits(shop):
    add_sessions(shop.warehouse, NOW)
    first_commit = shop.warehouse.latest_commit()
    add_sessions(shop.warehouse, NOW, order_id="B")
    upkeep.compact_table(shop.warehouse, NOW, table="finalized_sessions")
    assert shop.table("finalized_sessions", "order_id") == ["A", "B"]
    assert len(shop.warehouse.latest_commit().stored("finalized_sessions").folders) == 1
    assert values(
        shop.warehouse.read("finalized_sessions", first_commit), "order_id"
    ) == ["A"]


def test_incremental_read_returns_each_row_once_across_compaction(shop):
    @repeatable_job
    def read_incrementally(run):
        run.save_result(read_appended_rows(run, "landed_files"))

    def land_file(body):
        upkeep.land_files(
            shop.warehouse, NOW, kind="reply_batch", path=shop.file(f"{body}.txt", body)
        )

    land_file("A")
    assert values(read_incrementally(shop.warehouse, NOW), "body") == ["A"]
    land_file("B")
    upkeep.compact_table(shop.warehouse, NOW, table="landed_files")
    land_file("C")
    assert values(read_incrementally(shop.warehouse, NOW), "body") == ["B", "C"]
    assert read_incrementally(shop.warehouse, NOW).isEmpty()


def test_concurrent_commit_triggers_retry_only_if_input_table_changed(shop):
    row_counts = []

    @repeatable_job
    def append_after_concurrent_commit(run, reads):
        row_counts.append(run.read(reads).count())
        add_sessions(shop.warehouse, NOW, order_id=reads)
        run.append("finalized_sessions", sessions(run, "slow"))

    append_after_concurrent_commit(shop.warehouse, NOW, reads="shipments")
    append_after_concurrent_commit(shop.warehouse, NOW, reads="finalized_sessions")
    assert row_counts == [0, 2, 3]
    assert shop.table("finalized_sessions", "order_id") == [
        "finalized_sessions",
        "shipments",
        "slow",
        "slow",
    ]


def test_exhausted_retries_raise_conflict_error_and_commit_nothing(shop):
    @repeatable_job
    def append_after_concurrent_commit(run):
        add_sessions(
            shop.warehouse, NOW, order_id=str(run.read("finalized_sessions").count())
        )
        run.append("finalized_sessions", sessions(run, "slow"))

    with pytest.raises(ConflictError):
        append_after_concurrent_commit(shop.warehouse, NOW)
    assert shop.table("finalized_sessions", "order_id") == ["0", "1", "2"]


def test_source_path_can_be_overridden_and_missing_table_raises(spark, shop):
    shop.add("shipments", {"order_id": "A"})
    source = SourceTables(
        spark, shop.folder / "nowhere", {"shipments": shop.source / "shipments.parquet"}
    )
    warehouse = Warehouse(source, shop.folder / "other")
    assert warehouse.read("shipments").count() == 1
    with pytest.raises(AnalysisException):
        warehouse.read("shop_orders")


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch_scope(spark):
        file_uri, *_ = materialize(spark.range(3)).inputFiles()
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
        )
        path = Path(urlparse(file_uri).path)
        assert path.is_relative_to(urlparse(checkpoint_dir).path) and path.exists()
    assert not path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
