"""Streaming job for packing bench scan events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stallkeeper.operators.core.joins import prefilter_by_keys
from stallkeeper.operators.fulfillment import sessions
from stallkeeper.operators.fulfillment.work_orders import build_order_requirements
from stallkeeper.session import materialize
from stallkeeper.sources.warehouse import Run, Warehouse
from stallkeeper.streaming import bench_state
from stallkeeper.streaming.runner import StateInput, Pace, start_stateful_stream

# Blocks bound the size of a state entry, and shards spread each block across tasks. Neither value may change
# while a stream's checkpoint is in use.
_IDS_PER_BLOCK, _SHARDS_PER_BLOCK = 2**15, 64


def stream_packing_sessions(
    warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each order's packing session into `packing_sessions` as bench requests arrive.

    The result matches a replay in event ID order, regardless of arrival order. Each scan is validated against
    the work order as of the time the scan is ingested.
    """

    def build_blocks(run: Run, events: DataFrame) -> DataFrame:
        orders = prefilter_by_keys(run.read("shop_orders"), events, "order_id")
        requirements = materialize(
            build_order_requirements(orders, run.read("catalogue_products"))
        )
        return sessions.build_request_blocks(
            events.filter(col("order_id").isNotNull()), requirements, _IDS_PER_BLOCK
        )

    def track_sessions(stream_df: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("order_id"), lit(_SHARDS_PER_BLOCK))
        # Parsing one JSON string in Python is much faster than having Spark convert an array of structs.
        sharded_df = stream_df.withColumns(
            {"shard": shard, "steps": to_json("steps", {"ignoreNullFields": "false"})}
        )
        summaries = sharded_df.groupBy("block", "shard").transformWithState(
            bench_state.BlockSummaryProcessor(),
            bench_state.SUMMARY_SCHEMA,
            "append",
            "none",
        )
        return summaries.groupBy("order_id").transformWithState(
            bench_state.OrderSessionProcessor(),
            bench_state.SESSION_SCHEMA,
            "append",
            "none",
        )

    state_input = StateInput("scan_events", bench_state.INPUT_SCHEMA, build_blocks)
    return start_stateful_stream(
        warehouse,
        "stream_packing_sessions",
        state_input,
        track_sessions,
        "packing_sessions",
        pace,
    )
