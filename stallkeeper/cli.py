"""Command-line interface to run a job, start a stream, execute a query or inspect a table."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.functions.times import to_utc
from stallkeeper.plans import (
    accounting,
    cancellations,
    catalogue,
    cycles,
    exports,
    fulfillment,
    orders,
    requests,
    shipping,
    statuses,
    support,
    upkeep,
)
from stallkeeper.queries import discover_queries
from stallkeeper.session import build_session
from stallkeeper.settings import Settings
from stallkeeper.sources.schemas import TABLES
from stallkeeper.sources.tables import SourceTables
from stallkeeper.sources.warehouse import Warehouse
from stallkeeper.streaming import fulfillment as bench_streams
from stallkeeper.streaming import orders as order_streams
from stallkeeper.streaming import support as support_streams
from stallkeeper.streaming.runner import Pace

JOBS = (
    cycles.order_cycle,
    cycles.courier_cycle,
    cycles.status_intake_cycle,
    cycles.support_cycle,
    statuses.take_in_status_events,
    statuses.refresh_current_status,
    orders.import_orders,
    orders.accept_orders,
    orders.migrate_legacy_orders,
    orders.clear_shipped_orders,
    orders.build_order_lines,
    shipping.create_postal_labels,
    shipping.update_tracking,
    shipping.create_courier_labels,
    shipping.follow_up_courier_updates,
    shipping.request_courier_shipments,
    shipping.archive_courier_labels,
    requests.refresh_outbox,
    requests.request_followups,
    requests.request_label_retries,
    cancellations.request_cancellations,
    cancellations.cancel_shipments,
    exports.ingest_order_exports,
    exports.export_courier_manifest,
    exports.label_order_export,
    accounting.analyse_settlement,
    accounting.summarize_taxes,
    accounting.ingest_ledger_files,
    accounting.settle_ledger_files,
    accounting.land_transactions,
    accounting.analyse_feed_settlement,
    accounting.train_refund_risk,
    accounting.score_refund_risk,
    support.sync_messages,
    support.merge_customer_directory,
    support.send_auto_replies,
    support.dispatch_reply_decisions,
    support.post_staff_replies,
    support.answer_status_questions,
    support.train_intent_triage,
    support.triage_messages,
    support.answer_open_questions,
    catalogue.import_catalogue,
    catalogue.export_catalogue,
    catalogue.apply_catalogue_commands,
    catalogue.add_variants,
    catalogue.update_attributes,
    catalogue.apply_offers,
    catalogue.load_inventory_masters,
    catalogue.look_up_components,
    catalogue.forecast_component_demand,
    fulfillment.replay_packing_sessions,
    fulfillment.post_component_usage,
    upkeep.land_files,
    upkeep.audit_landed_json,
    upkeep.check_constraints,
    upkeep.compact_table,
)

STREAMS = (
    order_streams.stream_order_import,
    order_streams.stream_order_queues,
    order_streams.stream_order_revenue,
    order_streams.stream_failure_rates,
    support_streams.stream_message_sync,
    support_streams.stream_auto_replies,
    bench_streams.stream_packing_sessions,
)

_SETTINGS_PARAMS = ("sender", "auto_replies")
_INJECTED_PARAMS = ("run", "warehouse", "as_of", *_SETTINGS_PARAMS)
_OPTION_TYPES = {
    "since": datetime.fromisoformat,
    "event_time": datetime.fromisoformat,
    "entry_types": json.loads,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stallkeeper").setLevel(logging.INFO)
    return arguments.command(build_session(), arguments) or 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _build_warehouse(spark, arguments)
    previous_exports = warehouse.latest_commit().exports
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.target)
    }
    result = arguments.target(
        warehouse,
        _resolve_as_of(arguments),
        **options,
        **_load_settings_kwargs(arguments),
    )
    for name, folder in (
        warehouse.latest_commit().exports.items() - previous_exports.items()
    ):
        print(f"{name}\t{warehouse.path(folder)}")
    return 1 if isinstance(result, cycles.Cycle) and result.failed_stages else 0


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    trigger_config = Pace(arguments.every, arguments.files_per_batch, arguments.as_of)
    arguments.target(
        _build_warehouse(spark, arguments),
        trigger_config,
        **_load_settings_kwargs(arguments),
    ).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = (
        _build_warehouse(spark, arguments)
        if arguments.warehouse
        else _build_source_tables(spark, arguments)
    )
    as_of_kwargs = (
        {"as_of": _resolve_as_of(arguments)}
        if "as_of" in inspect.signature(arguments.target).parameters
        else {}
    )
    _write_or_show(
        arguments.target(
            spark, tables, **as_of_kwargs, **_load_settings_kwargs(arguments)
        ),
        arguments.output,
    )


def _table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    df = _build_warehouse(spark, arguments).read(
        arguments.name, since=arguments.since, until=arguments.until
    )
    _write_or_show(df, arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_source_tables(
    spark: SparkSession, arguments: argparse.Namespace
) -> SourceTables:
    return SourceTables(
        spark,
        arguments.source,
        dict(entry.split("=", 1) for entry in arguments.location),
    )


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(_build_source_tables(spark, arguments), arguments.warehouse)


def _resolve_as_of(arguments: argparse.Namespace) -> datetime:
    return to_utc(arguments.as_of or datetime.now(UTC))


def _load_settings_kwargs(arguments: argparse.Namespace) -> dict:
    """Load the settings and return those the target function accepts as keyword arguments."""
    settings = (
        Settings.from_toml(arguments.settings.read_text(encoding="utf-8"))
        if arguments.settings
        else Settings()
    )
    return {
        name: getattr(settings, name)
        for name in _SETTINGS_PARAMS
        if name in inspect.signature(arguments.target).parameters
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for name, option in inspect.signature(job).parameters.items()
        if name not in _INJECTED_PARAMS
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallkeeper", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    for job, target_parser in _add_subcommand(
        subparsers, "run", "run a job on a warehouse", _run, JOBS
    ):
        _add_common_options(target_parser, needs_warehouse=True)
        for option in _get_job_options(job):
            option_type = _OPTION_TYPES.get(
                option.name, int if option.annotation is int else str
            )
            flag = "--" + option.name.replace("_", "-")
            target_parser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                required=option.default is option.empty,
            )

    for _, target_parser in _add_subcommand(
        subparsers,
        "stream",
        "keep a warehouse current as files arrive",
        _stream,
        STREAMS,
    ):
        _add_common_options(target_parser, needs_warehouse=True)
        target_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        target_parser.add_argument("--files-per-batch", type=int)

    for _, target_parser in _add_subcommand(
        subparsers,
        "query",
        "compute a report, or give a job a trial run",
        _query,
        discover_queries(),
    ):
        _add_common_options(target_parser, needs_warehouse=False)
        target_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise it is shown",
        )

    table_parser = subparsers.add_parser(
        "table", help="show or copy a table as it is now"
    )
    table_parser.set_defaults(command=_table)
    table_parser.add_argument("name", choices=TABLES, metavar="NAME")
    table_parser.add_argument(
        "--output", help="a new folder for a Parquet copy; otherwise it is shown"
    )
    table_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="of a dated log, only the rows from this time on",
    )
    table_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="of a dated log, only the rows before this time",
    )
    _add_common_options(table_parser, needs_warehouse=True)
    return parser


def _add_subcommand(
    subparsers,
    name: str,
    help_text: str,
    handler: Callable,
    targets: Sequence[Callable],
):
    """Add a subcommand that selects a target function by name, and yield each target with its parser."""
    target_subparsers = subparsers.add_parser(name, help=help_text).add_subparsers(
        required=True, metavar="NAME"
    )
    for target in targets:
        description = inspect.getdoc(target)
        target_parser = target_subparsers.add_parser(
            target.__name__, help=description.splitlines()[0], description=description
        )
        target_parser.set_defaults(command=handler, target=target)
        yield target, target_parser


def _add_common_options(parser: argparse.ArgumentParser, needs_warehouse: bool) -> None:
    parser.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    parser.add_argument(
        "--location",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a source table that lies elsewhere",
    )
    parser.add_argument(
        "--warehouse", required=needs_warehouse, help="the folder that jobs write to"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the clock in ISO 8601; by default, now",
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with the sender and the reply texts"
    )
