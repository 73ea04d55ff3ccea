"""Transactional storage for job outputs: plain Parquet files, published by one small commit file per run.

A run writes all output to its own folders. Only after every write has succeeded does it add a commit file
that lists the folders and files making up each table. A run's table changes are therefore atomic, a crashed
run leaves nothing visible to readers, and no file is ever overwritten. Reading a table scans the paths
listed in the commit, with no merge on read.

    <root>/commits/000000007.json
    <root>/claims/<job>/<run>/7
    <root>/tables/<table>/run=<attempt>/[day=<date>/ or key_range=<number>/]part-*.parquet
    <root>/runs/<job>/<attempt>/<result or export>/
"""

import contextvars
import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stallkeeper.functions.times import to_utc
from stallkeeper.operators.core.joins import semi_join
from stallkeeper.session import materialize, scratch_scope
from stallkeeper.sources import filesystem, layout
from stallkeeper.sources.files import empty_dataframe
from stallkeeper.sources.key_ranges import KeyRange, rows_per_range, write_ranges
from stallkeeper.sources.schemas import KEYS, SOURCE_TABLES, TABLES, column_types
from stallkeeper.sources.shared_history import HISTORY_TABLE, HistoryIdOffsets
from stallkeeper.sources.tables import SourceTables

_log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 3
_MAX_CONCURRENT_WRITES = 6
_FILE_NAME_COLUMN = "_metadata.file_name"


class ConflictError(RuntimeError):
    """A concurrent run changed a table that this run depends on. Nothing was committed."""


@dataclass(frozen=True)
class TableManifest:
    """The data written to a table, as paths relative to the root: whole `folders`, and one file per key range.

    The table also includes its source rows unless `replaces_source` is set. An upsert rewrites the affected
    source files into `ranges` and records them as `superseded`.
    """

    folders: list[str] = field(default_factory=list)
    ranges: list[KeyRange] = field(default_factory=list)
    replaces_source: bool = False
    superseded: list[str] = field(default_factory=list)


@dataclass
class Commit:
    """A snapshot of the warehouse state after a run."""

    number: int = 0
    tables: dict[str, TableManifest] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    cursors: dict[str, int] = field(default_factory=dict)
    last_run: dict[str, str | None] = field(default_factory=dict)
    last_result: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Self:
        data = json.loads(text)
        for name, manifest in data["tables"].items():
            data["tables"][name] = TableManifest(
                **manifest | {"ranges": list(map(KeyRange._make, manifest["ranges"]))}
            )
        return cls(**data)

    def stored(self, table: str) -> TableManifest:
        return self.tables.get(table, TableManifest())

    def as_numbered(self, table: str, source_df: DataFrame) -> DataFrame:
        """Apply the history ID offsets to source rows; other tables pass through. See `shared_history`."""
        id_offsets = (
            HistoryIdOffsets.from_cursors(self.cursors)
            if table == HISTORY_TABLE
            else None
        )
        return id_offsets.without_stored(source_df) if id_offsets else source_df


class Warehouse:
    """The source tables combined with all data committed under `root`.

    Keyed tables are range-partitioned, with at most about `rows_per_range` rows per range.
    """

    def __init__(
        self, source: SourceTables, root: str, rows_per_range: int = 1_000_000
    ):
        self.source = source
        self.rows_per_range = rows_per_range
        self.spark = source.spark
        self.root = str(root).rstrip("/")

    def read(
        self,
        table: str,
        commit: Commit | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read a table as of `commit` (default: latest). `since` and `until` filter date-partitioned tables."""
        commit = commit or self.latest_commit()
        manifest = commit.stored(table)
        df = self.read_stored(table, manifest, since, until)
        if table in SOURCE_TABLES and (
            table not in commit.tables or self.shows_source(table, manifest)
        ):
            source_df = commit.as_numbered(table, self.source_rows(table, manifest))
            df = source_df.unionByName(df) if table in commit.tables else source_df
        return layout.filter_by_period(df, table, since, until)

    def read_stored(
        self,
        table: str,
        manifest: TableManifest,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        paths = [
            self.path(rel_path)
            for rel_path in (*manifest.folders, *(r.file for r in manifest.ranges))
        ]
        return layout.read_table(
            self.spark, table, self.path(f"tables/{table}"), paths, since, until
        )

    def shows_source(self, table: str, manifest: TableManifest) -> bool:
        return not manifest.replaces_source and self.source.has(table)

    def source_rows(self, table: str, manifest: TableManifest) -> DataFrame:
        df = self.source.read(table)
        return (
            df.filter(~col(_FILE_NAME_COLUMN).isin(manifest.superseded))
            if manifest.superseded
            else df
        )

    def export_location(self, name: str) -> str | None:
        """Return the path of the current version of an export or model, if any."""
        folder = self.latest_commit().exports.get(name)
        return folder and self.path(folder)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def latest_commit(self) -> Commit:
        """Return the latest commit. Commit numbers have no gaps, so exponential search avoids a directory listing."""
        number, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.commit(number)

    def commit(self, number: int) -> Commit:
        if number == 0:
            return Commit()
        return Commit.from_json(
            filesystem.read_text(self.spark, self._commit_path(number))
        )

    def commit_of(self, job: str, run_id: str) -> Commit | None:
        """Return the commit that published a run, or None if the run has not committed.

        A run records its intended commit number first, so a crash before the commit can be distinguished
        from a crash after it.
        """
        claims = filter(
            str.isdigit,
            filesystem.list_folder(self.spark, self._claims_path(job, run_id)),
        )
        existing = (
            number
            for number in map(int, claims)
            if filesystem.exists(self.spark, self._commit_path(number))
        )
        return next(
            (
                commit
                for commit in map(self.commit, sorted(existing))
                if commit.last_run.get(job) == run_id
            ),
            None,
        )

    def execute(
        self,
        job: str,
        run_id: str | None,
        as_of: datetime,
        job_fn: Callable[["Run"], None],
    ) -> DataFrame | None:
        """Run `job_fn`, commit its writes and return its saved result.

        Idempotent per `run_id`: if the job has already committed a run with this ID, `job_fn` is skipped
        and that run's result is returned. On a conflict with a concurrent run, it is retried against
        the latest commit, up to `_MAX_ATTEMPTS` attempts in total.
        """
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                result_folder = self._attempt(job, run_id, as_of, job_fn)
                return (
                    self.spark.read.parquet(self.path(result_folder))
                    if result_folder
                    else None
                )
            except ConflictError as conflict:
                if not attempts_left:
                    raise
                _log.warning("%s; trying again", conflict)

    def _attempt(
        self,
        job: str,
        run_id: str | None,
        as_of: datetime,
        job_fn: Callable[["Run"], None],
    ) -> str | None:
        start = self.latest_commit()
        if run_id is not None and (existing_commit := self.commit_of(job, run_id)):
            _log.info("%s has already finished run %s", job, run_id)
            return existing_commit.last_result[job]
        with scratch_scope(self.spark), ThreadPoolExecutor(
            _MAX_CONCURRENT_WRITES
        ) as write_pool:
            run = Run(self, start, job, as_of, write_pool)
            job_fn(run)
        if not run.has_changes():
            return None
        commit = run.commit_after(self.latest_commit(), run_id)
        if run_id is not None:
            filesystem.create_text_atomically(
                self.spark, f"{self._claims_path(job, run_id)}/{commit.number}", run_id
            )
        commit_json = json.dumps(asdict(commit), indent=1)
        if not filesystem.create_text_atomically(
            self.spark, self._commit_path(commit.number), commit_json
        ):
            raise ConflictError(f"{job}: another run took commit {commit.number}")
        return commit.last_result[job]

    def _commit_path(self, number: int) -> str:
        return self.path(f"commits/{number:09d}.json")

    def _claims_path(self, job: str, run_id: str) -> str:
        return self.path(
            f"claims/{job}/{hashlib.sha256(run_id.encode()).hexdigest()[:24]}"
        )


class Run:
    """One execution of a job. It reads a snapshot of the tables as of the `start` commit.

    Writes are submitted immediately and run in the background, so independent outputs are written concurrently.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        start: Commit,
        job: str,
        as_of: datetime,
        write_pool: ThreadPoolExecutor,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.start = start
        self.job = job
        self.as_of = to_utc(as_of)
        self._attempt = f"{self.as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._changes = Commit(last_result={job: None})
        self._appended: dict[str, list[str]] = {}
        self._rewritten: dict[str, Future[TableManifest]] = {}
        self._relied_on: set[str] = set()
        self._writers = write_pool
        self._writes: list[Future] = []

    def has(self, table: str) -> bool:
        self._relied_on.add(table)
        return table in self.start.tables or self.warehouse.source.has(table)

    def read(self, table: str, since: datetime | None = None) -> DataFrame:
        """Read a table. A missing source table raises an error; an output table not yet written is empty."""
        self._relied_on.add(table)
        return self.warehouse.read(table, self.start, since)

    def read_if_present(self, table: str, since: datetime | None = None) -> DataFrame:
        """Read a table that a new shop may not have yet, returning an empty DataFrame if it is missing."""
        if table in SOURCE_TABLES and not self.has(table):
            _log.warning(
                "%s does not exist and counts as empty",
                self.warehouse.source.location(table),
            )
            return empty_dataframe(self.spark, TABLES[table])
        return self.read(table, since)

    def look_up(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys_df`, pruning the key ranges that cannot match."""
        self._relied_on.add(table)
        manifest = self.start.stored(table)
        if len(manifest.ranges) > 1:
            manifest = replace(
                manifest,
                ranges=[
                    manifest.ranges[i]
                    for i in rows_per_range(keys_df, table, manifest.ranges)
                ],
            )
        pruned_commit = (
            replace(self.start, tables={table: manifest})
            if table in self.start.tables
            else self.start
        )
        return semi_join(
            self.warehouse.read(table, pruned_commit), keys_df, KEYS[table]
        )

    def has_export(self, name: str) -> bool:
        return name in self.start.exports

    def saved_export(self, name: str) -> str:
        """Return the path of an export or model written by an earlier run, or raise `LookupError`."""
        if not self.has_export(name):
            raise LookupError(f"No run has written {name} yet")
        return self.warehouse.path(self.start.exports[name])

    def cursor(self, name: str, owner: str | None = None) -> int | None:
        """Return an input's committed read position. `owner` is a job or table and defaults to this job."""
        return self.start.cursors.get(f"{owner or self.job}/{name}")

    def move_cursor(self, name: str, position: int, owner: str | None = None) -> None:
        self._changes.cursors[f"{owner or self.job}/{name}"] = position

    def save_result(self, df: DataFrame) -> DataFrame:
        """Write the job's result and read it back for use by downstream outputs."""
        folder = self._changes.last_result[self.job] = (
            f"runs/{self.job}/{self._attempt}/result"
        )
        return materialize(df, self.spark, path=self.warehouse.path(folder))

    def append(self, table: str, df: DataFrame) -> None:
        folder = self._new_folder(table)
        self._in_background(
            partial(
                layout.write_table,
                _conform_to_schema(df, table),
                table,
                self.warehouse.path(folder),
            )
        )
        self._appended.setdefault(table, []).append(folder)

    def upsert(
        self, table: str, df: DataFrame, retracted: DataFrame | None = None
    ) -> None:
        """Upsert `df` by the table's key, and delete any other rows whose key is in `retracted`.

        Only the affected key ranges are rewritten.
        """
        self._rewrite(
            table,
            partial(
                self._merge,
                table,
                self.start.stored(table),
                _conform_to_schema(df, table),
                retracted,
            ),
        )

    def replace(self, table: str, df: DataFrame) -> None:
        df = _conform_to_schema(df, table)
        empty_manifest = TableManifest(replaces_source=True)
        self._rewrite(
            table,
            partial(
                self._merge if table in KEYS else self._write_whole,
                table,
                empty_manifest,
                df,
            ),
        )

    def replace_and_read(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, wait for the write to finish and return the new contents."""
        self.replace(table, df)
        return self.warehouse.read_stored(table, self._rewritten[table].result())

    def compact(self, table: str) -> None:
        """Compact a table's appended folders into its key ranges, or into one folder if it has no key."""
        manifest = self.start.stored(table)
        if table in KEYS:
            self.upsert(table, empty_dataframe(self.spark, TABLES[table]))
        else:
            df = layout.cluster_for_write(
                self.warehouse.read_stored(table, manifest), table
            )
            self._rewrite(table, partial(self._write_whole, table, manifest, df))

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a non-table output. `write_fn` is called with the path of the new folder."""
        folder = self._changes.exports[name] = (
            f"runs/{self.job}/{self._attempt}/{len(self._writes)}-{name}"
        )
        self._in_background(partial(write_fn, self.warehouse.path(folder)))

    def has_changes(self) -> bool:
        return bool(
            self._writes or self._changes.cursors or self._changes.last_result[self.job]
        )

    def commit_after(self, latest: Commit, run_id: str | None) -> Commit:
        """Wait for pending writes, check for conflicts and return `latest` with this run's changes applied."""
        for future in self._writes:
            future.result()
        stale_tables = [
            table
            for table in self._relied_on
            if latest.tables.get(table) != self.start.tables.get(table)
        ]
        if stale_tables or latest.last_run.get(self.job) != self.start.last_run.get(
            self.job
        ):
            raise ConflictError(
                f"{self.job} was overtaken by another run; changed tables: {sorted(stale_tables)}"
            )
        tables = latest.tables | {
            table: future.result() for table, future in self._rewritten.items()
        }
        for table, folders in self._appended.items():
            manifest = tables.get(table, TableManifest())
            tables[table] = replace(manifest, folders=manifest.folders + folders)
        return Commit(
            number=latest.number + 1,
            tables=tables,
            exports=latest.exports | self._changes.exports,
            cursors=latest.cursors | self._changes.cursors,
            last_run=latest.last_run | {self.job: run_id},
            last_result=latest.last_result | self._changes.last_result,
        )

    def _rewrite(self, table: str, write_fn: Callable[..., TableManifest]) -> None:
        if table in self._rewritten:
            raise ValueError(f"A run can replace or update {table} only once")
        self._relied_on.add(table)
        self._rewritten[table] = self._in_background(
            partial(write_fn, folder=self._new_folder(table))
        )

    def _write_whole(
        self, table: str, manifest: TableManifest, df: DataFrame, *, folder: str
    ) -> TableManifest:
        layout.write_table(df, table, self.warehouse.path(folder))
        return replace(manifest, folders=[folder])

    def _merge(
        self,
        table: str,
        manifest: TableManifest,
        df: DataFrame,
        retracted: DataFrame | None = None,
        *,
        folder: str,
    ) -> TableManifest:
        """Merge `df` into the affected key ranges with an anti-join and a union.

        Appended folders and affected source files are compacted into the ranges in the same write.
        """
        warehouse = self.warehouse
        key_cols = KEYS[table]
        df = materialize(df)
        changed_keys = (
            df.select(key_cols)
            if retracted is None
            else df.select(key_cols).union(retracted.select(key_cols))
        )
        uncompacted_df = warehouse.read_stored(table, TableManifest(manifest.folders))
        affected_files = []
        if warehouse.shows_source(table, manifest):
            source_df = warehouse.source_rows(table, manifest)
            files_df = (
                semi_join(
                    source_df.select(*key_cols, _FILE_NAME_COLUMN),
                    changed_keys,
                    key_cols,
                )
                .select("file_name")
                .distinct()
            )
            affected_files = [row.file_name for row in files_df.collect()]
            uncompacted_df = uncompacted_df.unionByName(
                source_df.filter(col(_FILE_NAME_COLUMN).isin(affected_files))
            )

        row_counts = rows_per_range(
            changed_keys.union(uncompacted_df.select(key_cols)), table, manifest.ranges
        )
        if not row_counts:
            return manifest
        affected_ranges = {i: manifest.ranges[i] for i in row_counts if manifest.ranges}
        row_counts |= {
            i: row_counts[i] + key_range.rows
            for i, key_range in affected_ranges.items()
        }
        existing_df = uncompacted_df.unionByName(
            warehouse.read_stored(
                table, TableManifest(ranges=list(affected_ranges.values()))
            )
        )
        unchanged_df = existing_df.join(
            changed_keys.select(struct(*key_cols).alias("_key")),
            struct(*key_cols) == col("_key"),
            "left_anti",
        )
        max_rows = warehouse.rows_per_range
        root = warehouse.root
        ranges = write_ranges(
            unchanged_df.unionByName(df),
            table,
            manifest.ranges,
            row_counts,
            max_rows,
            root,
            folder,
        )
        return replace(
            manifest,
            folders=[],
            ranges=ranges,
            superseded=manifest.superseded + affected_files,
        )

    def _new_folder(self, table: str) -> str:
        return f"tables/{table}/run={self._attempt}-{len(self._writes)}"

    def _in_background(self, write_fn: Callable) -> Future:
        write_in_job_group = inheritable_thread_target(self.spark)(write_fn)
        self._writes.append(
            self._writers.submit(contextvars.copy_context().run, write_in_job_group)
        )
        return self._writes[-1]


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table schema. A missing column fails here rather than in a later read."""
    casts = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types(TABLES[table]).items()
    )
    return df.selectExpr(*casts)
