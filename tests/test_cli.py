"""Tests for the command-line interface. Support messages and settings are synthetic."""

import importlib
import pkgutil

import pytest

from stallkeeper import cli, plans
from stallkeeper.plans.jobs import Job
from stallkeeper.settings import Settings
from tests.shop import call, message, values


@pytest.fixture
def run(shop):
    def run_cli(*args):
        return cli.main(
            [
                *args,
                "--source",
                str(shop.source),
                "--warehouse",
                shop.warehouse.root,
                "--as-of",
                "2025-07-01",
            ]
        )

    return run_cli


def test_all_public_jobs_are_registered():
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    public_jobs = {
        job
        for module in modules
        for name, job in vars(module).items()
        if isinstance(job, Job) and name[0] != "_"
    }
    assert public_jobs <= set(cli.JOBS)


def test_job_uses_settings_file(shop, run, capsys):
    shop.add("support_messages", message("t", "customer", 2))
    settings_path = shop.file(
        "shop.toml", '[auto_replies]\ndelay_hours = 1.5\nfirst_text = "Soon!"\n'
    )
    assert run("run", "send_auto_replies", "--settings", settings_path) == 0
    run("table", "outbound_messages")
    assert "Soon!" in capsys.readouterr().out


def test_job_accepts_options_and_prints_export_paths(shop, run, capsys):
    shop.add("ledger_entries", *[{"order_id": "A"}] * 3)
    run(
        "run",
        "analyse_settlement",
        "--ledger-path",
        shop.file("ledger.csv", "Date,Cycle,Order ID\n,,B,,,,,,,,\n"),
    )
    assert (
        capsys.readouterr().out
        == f"statements\t{shop.warehouse.export_location('statements')}\n"
    )
    assert [line["order_id"] for line in shop.json_export("statements")] == ["B", "B"]


def test_queries_and_streams_read_job_output(spark, shop, run):
    shop.add_orders("pending_acceptance", "A")
    shop.add(
        "api_calls",
        call("A", "AcceptOrder"),
        call("A", "GetOrderStatus", {"order_state": "SHIPPING"}),
    )
    run("stream", "stream_order_queues")
    assert shop.table("order_queues", "queue") == ["accept"]
    run("run", "accept_orders")
    run("stream", "stream_order_queues")
    run("query", "order_work_queues", "--output", str(shop.folder / "queues"))
    assert (
        values(spark.read.parquet(str(shop.folder / "queues")), "queue")
        == shop.table("order_queues", "queue")
        == ["label"]
    )


def test_cycle_with_failed_stage_returns_nonzero_exit_code(shop, run):
    missing_path_args = [
        f"--location={table}={shop.folder / 'gone'}"
        for table in ("landed_files", "shop_orders")
    ]
    assert run("run", "courier_cycle", *missing_path_args) == 1


@pytest.mark.parametrize("text", ['[sender]\ntown = "X"', '[sendr]\ncity = "X"'])
def test_unknown_setting_raises(text):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_toml(text)
