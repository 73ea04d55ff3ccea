"""Decorators that turn a function taking a `Run` into a restartable warehouse job."""

import functools
import hashlib
import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from stallkeeper.functions.times import to_utc
from stallkeeper.sources.warehouse import Commit, Warehouse


class Job:
    """A job invoked as `job(warehouse, as_of, **options)`. The call returns the run's saved result, if any."""

    def __init__(self, work: Callable[..., None], once: bool, run_key: str = ""):
        functools.update_wrapper(self, work)
        self.name = work.__name__
        self._work = work
        self._once = once
        self._occasion = run_key

    def __call__(
        self, warehouse: Warehouse, as_of: datetime, **options
    ) -> DataFrame | None:
        run_id = self._run_id(warehouse, as_of, options) if self._once else None
        return warehouse.execute(
            self.name, run_id, as_of, functools.partial(self._work, **options)
        )

    def on(self, run_key: str) -> "Job":
        """Return a copy scoped to `run_key`. Runs with different keys are not restarts, even with the same `as_of`."""
        return Job(self._work, self._once, run_key)

    def commit(self, warehouse: Warehouse, as_of: datetime, **options) -> Commit | None:
        """Return the warehouse commit produced by this run, or None if the run has not finished."""
        return warehouse.commit_of(self.name, self._run_id(warehouse, as_of, options))

    def _run_id(self, warehouse: Warehouse, as_of: datetime, options: dict) -> str:
        bound_args = inspect.signature(self._work).bind(None, **options)
        bound_args.apply_defaults()
        digest = hashlib.sha256(
            repr((warehouse.source, bound_args.arguments)).encode()
        ).hexdigest()
        return f"{to_utc(as_of).isoformat()} {digest[:12]} {self._occasion}".rstrip()


def job(work: Callable[..., None]) -> Job:
    """Define a job with side effects. Rerunning it with the same `as_of` and options does not repeat them."""
    return Job(work, once=True)


def repeatable_job(work: Callable[..., None]) -> Job:
    """Define an idempotent job, such as one that only overwrites its outputs. It executes on every call."""
    return Job(work, once=False)
