"""Test that logging a few failures does not shuffle the payloads of the entire queue."""

from unittest import mock

from stallkeeper.plans import journal
from tests.shop import NOW, values
from tests.tuning import shuffled_rows


def test_only_failed_order_payloads_are_shuffled(spark, shop):
    queue_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "concat(id, '-A') AS order_id", "concat('request ', id) AS body"
    )
    failed_df = spark.range(19_999, 20_001).selectExpr(
        "concat(id, '-A') AS order_id", "array(id) AS call_ids"
    )
    run = mock.Mock(job="accept_orders", as_of=NOW, read=shop.warehouse.read)
    journal.append_failures(run, failed_df, "OrderAcceptance", queue_df)

    _, failure_log_df = run.append.call_args.args
    with shuffled_rows(spark) as shuffle_counts:
        assert values(failure_log_df, "related_id", "payload") == [
            ("19999-A", "request 19999"),
            ("20000-A", None),
        ]
    assert 0 < sum(shuffle_counts) <= 20
