"""Expose every report, job and stream as a function of `(spark, data)` that returns one DataFrame.

`data` is the directory of the source tables. Jobs and streams execute as a trial run: they do
all their work, but write to a new temporary warehouse. A report also accepts a `Warehouse`, in which
case it reads what jobs have written there.

A query may have a companion `.sql` file with the equivalent DuckDB query. The tests compare the two results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallkeeper.session import create_scratch_folder
from stallkeeper.sources.tables import SourceTables
from stallkeeper.sources.warehouse import Warehouse
from stallkeeper.streaming.runner import Pace

DataSource = str | SourceTables | Warehouse

# The default as-of time for queries. It is fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


def read_tables(spark: SparkSession, data: DataSource, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    tables = _resolve_tables(spark, data)
    return [tables.read(name) for name in names]


def create_temp_warehouse(spark: SparkSession, data: DataSource) -> Warehouse:
    """Create an empty warehouse on top of the source tables. It exists for the lifetime of the application."""
    if isinstance(data, Warehouse):
        raise ValueError(
            "A trial run starts from source tables. To change a warehouse, run the job itself."
        )
    return Warehouse(_resolve_tables(spark, data), create_scratch_folder(spark))


def run_stream_to_completion(
    start_stream: Callable[..., StreamingQuery],
    spark: SparkSession,
    data: DataSource,
    as_of: datetime,
) -> Warehouse:
    """Run a stream in a temporary warehouse until it has processed all source data, and return the warehouse."""
    warehouse = create_temp_warehouse(spark, data)
    start_stream(warehouse, Pace(as_of=as_of)).awaitTermination()
    return warehouse


def discover_queries() -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in this package's subpackages."""
    packages = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return [
        function
        for package in packages
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    ]


def load_query_sql(query: Callable) -> str | None:
    """Load a query's reference SQL, if any. Each `FROM {name}` is expanded to that query's SQL as a subquery."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    queries_by_name = {func.__name__: func for func in discover_queries()}
    sql = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"(?<=FROM )\{(\w+)\}",
        lambda match: f"(\n{load_query_sql(queries_by_name[match[1]])})",
        sql,
    )


def _resolve_tables(spark: SparkSession, data: DataSource) -> SourceTables | Warehouse:
    return (
        data
        if isinstance(data, SourceTables | Warehouse)
        else SourceTables(spark, data)
    )
