"""Reconstruct packing sessions by replaying each order's bench requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.slices import SLICE, slice_groups
from stallkeeper.operators.fulfillment import bench_rules
from stallkeeper.session import materialize


def deduplicate_requests(events_df: DataFrame) -> DataFrame:
    """Remove duplicate events, since benches may deliver the same event twice."""
    return events_df.select(
        "event_id", "order_id", "event_type", "barcode", "label_ok"
    ).distinct()


def classify_scans(requests_df: DataFrame, requirements_df: DataFrame) -> DataFrame:
    """Compute the `result` of each deduplicated request and the number of barcodes still `missing` after it.

    To avoid replaying a skewed order in a single task, its slices are summarized in parallel, the summaries
    are chained to find each slice's initial session state, and then all slices are replayed in parallel.
    """
    sliced = slice_groups(
        materialize(_steps(requests_df, requirements_df)), ["order_id"], ["event_id"]
    )
    initial_states_df = (
        _partition_and_sort_steps(sliced.rows_of_cut_groups())
        .mapInArrow(bench_rules.summarize_slices, bench_rules.SUMMARY_SCHEMA)
        .groupBy("order_id")
        .applyInArrow(
            bench_rules.chain_slices, "order_id string, slice int, entering array<int>"
        )
    )
    events_df = _partition_and_sort_steps(
        sliced.with_carried(initial_states_df.withColumnRenamed("slice", SLICE)),
        "entering",
    )
    return events_df.mapInArrow(
        bench_rules.replay_slices,
        "event_id bigint, order_id string, slot int, result string, missing int",
    )


def summarize_sessions(results_df: DataFrame) -> DataFrame:
    """Aggregate `classify_scans` output per order: sessions started and finalized, and barcodes still missing."""
    is_finalized = col("result") == "finalized"
    latest_missing = max_by("missing", "event_id")
    return (
        results_df.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("events"),
            count_if(col("result") == "started").alias("sessions"),
            count_if(is_finalized).alias("finalized"),
            latest_missing.isNotNull().alias("in_progress"),
            latest_missing.alias("missing"),
            F.max(when(col("result") == "started", col("event_id"))).alias(
                "last_start_id"
            ),
        )
    )


def open_sessions(results_df: DataFrame, requirements_df: DataFrame) -> DataFrame:
    """Return the sessions still in progress, each with the components `scanned` so far."""
    sessions_df = summarize_sessions(results_df).filter("in_progress")
    scans_df = (
        results_df.filter(col("result") == "success")
        .groupBy("order_id", "slot")
        .agg(F.max("event_id").alias("event_id"))
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct("event_id", "slot"))).alias("scans"))
    )
    session_scans = F.filter(
        "scans", lambda scan: scan["event_id"] > col("last_start_id")
    )
    scanned_components = coalesce(
        transform(session_scans, lambda scan: get("requires", scan["slot"] - 1)),
        array(),
    )
    joined_df = sessions_df.join(requirements_df, "order_id").join(
        scans_df, "order_id", "left"
    )
    return joined_df.select(
        "order_id",
        col("last_start_id").alias("started_event_id"),
        scanned_components.alias("scanned"),
        "missing",
    )


def build_request_blocks(
    events_df: DataFrame, requirements_df: DataFrame, ids_per_block: int
) -> DataFrame:
    """Collect each order's distinct requests into `steps`, with one row per `block` of event IDs to bound row size."""
    block = call_function("div", col("event_id"), lit(ids_per_block)).alias("block")
    steps = collect_set(struct("event_id", "request", "slot", "label_ok")).alias(
        "steps"
    )
    return (
        _steps(events_df, requirements_df)
        .groupBy("order_id", block, "required")
        .agg(steps)
    )


def _steps(requests_df: DataFrame, requirements_df: DataFrame) -> DataFrame:
    """Convert requests to state machine inputs. Malformed requests become null, and unmatched barcodes get slot 0."""
    event_type = col("event_type")
    is_well_formed = event_type.isin("start", "open", "finalize") | (
        (event_type == "scan") & col("barcode").isNotNull()
    )
    barcodes_df = requirements_df.select(
        "order_id", col("requires.barcode").alias("barcodes")
    )
    return lookup_join(requests_df, barcodes_df, "order_id", "left").select(
        "event_id",
        "order_id",
        when(col("order_id").isNotNull() & is_well_formed, event_type).alias("request"),
        coalesce_zero(array_position("barcodes", col("barcode")))
        .cast("int")
        .alias("slot"),
        is_true("label_ok").alias("label_ok"),
        coalesce(array_size("barcodes"), lit(bench_rules.NO_WORK_ORDER)).alias(
            "required"
        ),
    )


def _partition_and_sort_steps(steps_df: DataFrame, *extra_cols: str) -> DataFrame:
    projected_df = steps_df.select(
        "event_id",
        "order_id",
        col(SLICE).alias("slice"),
        *bench_rules.STEP_COLUMNS,
        *extra_cols
    )
    return projected_df.repartition("order_id", "slice").sortWithinPartitions(
        "order_id", "slice", "event_id"
    )
