"""Run many small Spark queries concurrently, since running them sequentially would leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_queries(
    request: pytest.FixtureRequest, run_query: Callable
) -> dict[Callable, Future]:
    """Call `run_query` once per distinct `query` parameter of the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(test.callspec.params["query"] for test in tests)
        }
