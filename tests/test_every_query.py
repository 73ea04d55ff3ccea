"""Tests for invariants shared by all queries, with or without a reference SQL implementation."""

import pytest

from stallkeeper.queries import discover_queries, load_query_sql
from tests.shop import Shop
from tests.side_by_side import submit_selected_queries


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    shop = Shop(spark, tmp_path_factory.mktemp("empty_shop"))
    return submit_selected_queries(
        request, lambda query: query(spark, str(shop.source)).toArrow()
    )


@pytest.fixture(scope="module")
def open_ended_results(request, spark, odd_shop):
    return submit_selected_queries(
        request, lambda query: query(spark, str(odd_shop.source)).toArrow()
    )


@parametrize_queries(query for query in discover_queries() if not load_query_sql(query))
def test_query_without_sql_handles_edge_case_rows(open_ended_results, query):
    assert open_ended_results[query].result().num_rows > 0
