"""A warehouse directory of Parquet tables, committed atomically one load at a time.

    <root>/<layer>/<table>/<load>-<random>/    immutable output of one load
        _closed=false/[_slice=<n>/]            rows that it inserted or copied forward
        _closed=true/[_slice=<n>/]             rows that it closed (history)
    <root>/_published/<load>.json              manifest listing each table's directories

A load writes new directories and then its manifest. Readers start from the latest manifest, so
they never see an in-progress or failed load, and every earlier snapshot stays readable.

Large tables are partitioned by `_slice`. Merges are copy-on-write: they rewrite partitions in which
they close rows and append to the others, so reading the live rows is always a plain scan.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.model.table import Table
from starmill.operators.bitmaps import (
    MAX_BROADCAST_ID_RANGE,
    build_bitmap,
    flag_in_bitmap,
    max_bitmap_chunks,
)
from starmill.operators.constraints import violation_counts_sql, max_lengths_sql
from starmill.operators.frames import create_empty_df, conform_to_schema
from starmill.operators.joins import lookup
from starmill.operators.merge import CLOSED, to_insert_changes
from starmill.operators.skew import are_many
from starmill.runtime import files
from starmill.runtime.measuring import write_with_metrics

_LOAD, _SLICE = "_load", "_slice"
_OPEN_ROWS = f"{CLOSED}=false"
_CLOSED_ROWS = f"{CLOSED}=true"

# Compact a partition after this many appends to keep small files from accumulating.
MAX_APPENDS = 16

# Broadcast closed keys up to this measured size, so partitions are rewritten without a shuffle.
MAX_BROADCAST_KEY_BYTES = 8 << 20

# Skip the shuffle if that writes at most this many times as many files as sorted rows would.
_MAX_FRAGMENTATION = 4


class NotLoaded(LookupError):
    """Raised when a requested table or load does not exist in the warehouse."""


class ConcurrentLoad(RuntimeError):
    """Raised when another load was committed after this one began."""


@dataclass(frozen=True)
class TablePart:
    """One load's write to a table: its directory relative to the root, and its write metrics.

    For each constraint from `constraints.get_row_constraints`, `breaches` counts the inserted rows
    that violate it and `longest` is their maximum length. `slices` lists the partitions in which
    rows were closed, and `key_bytes` is the size of those rows' keys. An appended part may have a
    `label`.
    """

    folder: str
    load: int
    added: int
    closed: int
    breaches: list[int]
    longest: list[int | None]
    last_key: int | None
    slices: list[str]
    key_bytes: int = 0
    label: str | None = None


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, its parts from oldest to newest, and each directory's `live` partitions.

    `origin` is the base value for partitioning. Once set, it is fixed until the table is reset.
    """

    schema: str
    parts: tuple[TablePart, ...] = ()
    live: Mapping[str, list[str]] = field(default_factory=dict)
    last_key: int = 0
    origin: int | None = None


@dataclass
class Snapshot:
    """The state of all tables as of one load.

    `run_date` is the date of the latest run. `batches` holds each stream's last applied batch ID.
    """

    spark: SparkSession
    root: str
    load: int
    run_date: date | None
    tables: dict[str, TableMetadata]
    batches: dict[str, int]
    _scans: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def has(self, table: Table) -> bool:
        return table.path in self.tables

    def parts(self, table: Table, since: int = 0) -> list[TablePart]:
        """Return the parts after load `since`. A table without history may list only the latest."""
        return [part for part in self._stored(table).parts if part.load > since]

    def last_load(self, table: Table) -> int:
        """Return the last load to write to the table since its creation or reset, or 0 if none."""
        return max((part.load for part in self.parts(table)), default=0)

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key assigned so far, or 0 if there is none."""
        return self._stored(table).last_key

    def added_rows(self, table: Table, since: int = 0) -> int:
        """Count the rows inserted by the `parts` after load `since`."""
        return sum(part.added for part in self.parts(table, since))

    def locations(self, table: Table) -> list[str]:
        """Return all data paths, including those of closed versions if the table keeps history."""
        history_paths = self._closed(table) if table.flag else []
        return self._live(table) + history_paths

    def read(self, table: Table) -> DataFrame:
        """Read all rows, including closed versions if the table keeps history."""
        return self._scan(table, self.locations(table)).drop(_LOAD)

    def live(self, table: Table, *, since: int = 0) -> DataFrame:
        """Read the rows that are not closed, optionally only those inserted after load `since`."""
        if since and table.flag and len(self.parts(table, since)) <= 1:
            return self.added(table, since)
        df = self._scan(table, self._live(table))
        return (df.filter(f"{_LOAD} > {since}") if since else df).drop(_LOAD)

    def current(self, table: Table, *, since: int = 0) -> DataFrame:
        """Read live rows, excluding a dimension's unknown member, which is not a record version."""
        df = self.live(table, since=since)
        return df.filter(table.flag) if table.flag else df

    def among(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Filter the live rows with a null-safe semi join on all columns of `keys_df`.

        Partitions that cannot contain those keys are pruned.
        """
        partitions = None
        if table.slicing and self._live(table):
            partitions_df = keys_df.selectExpr(self._slice_name(table)).distinct()
            partitions = {name for (name,) in partitions_df.collect()}
        df = self._scan(table, self._live(table, partitions)).drop(_LOAD)
        return lookup(df, keys_df.distinct(), keys_df.columns, "semi", null_safe=True)

    def added(self, table: Table, since: int = 0) -> DataFrame:
        """Read the rows inserted by the `parts` after load `since`, as originally written."""
        parts = self.parts(table, since)
        paths = [
            f"{self.root}/{part.folder}/{_OPEN_ROWS}" for part in parts if part.added
        ]
        return self._scan(table, paths).drop(_LOAD)

    def changes(self, table: Table, since: int = 0) -> DataFrame:
        """Read the change sets of the `parts` after load `since`."""
        closed_df = self._scan(table, self._closed(table, since)).drop(_LOAD)
        return to_insert_changes(self.added(table, since)).union(
            closed_df.selectExpr("*", "true")
        )

    def _stored(self, table: Table) -> TableMetadata:
        if not self.has(table):
            raise NotLoaded(f"{table.path} has not been created in {self.root}")
        return self.tables[table.path]

    def _slice_name(self, table: Table) -> str | None:
        return table.slicing and table.slicing.counted_from(self._stored(table).origin)

    def _live(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        return self._locate(self._stored(table).live, partitions)

    def _locate(
        self, live: Mapping[str, list[str]], partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.root}/{folder}/{_OPEN_ROWS}" + (f"/{_SLICE}={name}" if name else "")
            for folder, names in live.items()
            for name in names
            if partitions is None or name in partitions
        ]

    def _closed(self, table: Table, since: int = 0) -> list[str]:
        parts = self.parts(table, since)
        return [
            f"{self.root}/{part.folder}/{_CLOSED_ROWS}" for part in parts if part.closed
        ]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        """Read `paths`. They are immutable, so each combination's file listing is cached."""
        if not paths:
            return create_empty_df(self.spark, table).selectExpr("*", f"0 {_LOAD}")
        schema = f"{table.ddl}, {_LOAD} int"
        cache_key = (schema, *paths)
        if cache_key not in self._scans:
            self._scans[cache_key] = files.read_parquet(self.spark, schema, paths)
        return self._scans[cache_key]


@dataclass
class Transaction(Snapshot):
    """A load in progress. It reads its own writes, which are invisible to others until `publish`.

    Different tables may be written from different threads.
    """

    _unapplied: dict[Table, Lock] = field(
        default_factory=dict, repr=False, compare=False
    )

    def create(self, tables: Iterable[Table]) -> None:
        """Create any of the tables that do not exist yet."""
        self.reset([table for table in tables if not self.has(table)])

    def reset(self, tables: Iterable[Table]) -> None:
        """Recreate the tables as empty tables with their declared schemas."""
        for table in tables:
            self._unapplied.pop(table, None)
            self.tables[table.path] = TableMetadata(table.ddl)

    def align_slices(self, table: Table, rows: DataFrame) -> None:
        """Initialize the table's partition origin from `rows`, unless it is already set.

        Every write does this. Call it first with materialized rows to avoid computing the write's
        input twice.
        """
        if (
            table.slicing
            and table.slicing.origin
            and self._stored(table).origin is None
        ):
            (origin,) = rows.selectExpr(table.slicing.origin).first()
            self.tables[table.path] = replace(self._stored(table), origin=origin)

    def is_gathered(self, table: Table, rows: DataFrame) -> bool:
        """Check whether the materialized `rows` are clustered, with few table partitions per task.

        Always false for an unpartitioned table.
        """
        if not table.slicing:
            return False
        task_partitions_df = rows.selectExpr(
            "spark_partition_id() AS task", f"{self._slice_name(table)} AS name"
        )
        is_clustered = f"count(*) <= {_MAX_FRAGMENTATION} * (size(collect_set(task)) + size(collect_set(name)))"
        return task_partitions_df.distinct().selectExpr(is_clustered).first()[0]

    def gather(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition `rows` so that each task holds few of the table's partitions."""
        return _sliced(rows, self._slice_name(table))[0].drop(_SLICE)

    def replace(self, table: Table, rows: DataFrame, checked: str = "true") -> None:
        """Overwrite the table, counting violations on rows matching the SQL predicate `checked`."""
        self.reset([table])
        self._add(table, self._write(table, rows, checked=checked), {})

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table without a key, replacing any appended under the same `label`."""
        labels = {part.folder: part.label for part in self.parts(table) if part.label}
        live = self._stored(table).live
        unlabeled = {
            folder: names for folder, names in live.items() if folder not in labels
        }
        other_labeled = {
            folder: live[folder] for folder in labels if labels[folder] != label
        }
        part = self._write(table, rows, label=label)
        self._add(table, part, other_labeled | self._overwrite(table, unlabeled, part))

    def merge(
        self, table: Table, changes_df: DataFrame, *, gathered: bool = False
    ) -> None:
        """Write a change set to a keyed table, at most once per load.

        The changes are readable immediately, while reading the live rows blocks on `apply`.
        Set `gathered` to skip the shuffle when the changes are already clustered by partition.
        """
        if self.last_load(table) == self.load:
            raise ValueError(f"{table.path} has already been written by this load")
        part = self._write(table, changes_df, closed=CLOSED, gather=not gathered)
        self._add(table, part, self._stored(table).live)
        self._unapplied[table] = Lock()

    def apply(self, table: Table) -> None:
        """Rewrite the partitions in which this load's merge closed rows, if still pending."""
        with self._unapplied.get(table, Lock()):
            if table in self._unapplied:
                metadata = self._stored(table)
                previous_live = dict(metadata.live)
                part = metadata.parts[-1]
                new_live = {part.folder: previous_live.pop(part.folder)}
                live = self._overwrite(table, previous_live, part) | new_live
                self.tables[table.path] = replace(metadata, live=live)
                del self._unapplied[table]

    def written(self, table: Table) -> DataFrame:
        """Read the change set that this load wrote to the table."""
        return self.changes(table, since=self.load - 1)

    def publish(self) -> Snapshot:
        """Commit this load, atomically making all of its writes visible to readers."""
        for table in list(self._unapplied):
            self.apply(table)
        manifest = {
            "run_date": self.run_date and self.run_date.isoformat(),
            "tables": {
                path: asdict(metadata) for path, metadata in sorted(self.tables.items())
            },
            "batches": self.batches,
        }
        try:
            files.create_text_file(
                self.spark, _manifest_path(self.root, self.load), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentLoad(
                f"load {self.load} of {self.root} is already published"
            ) from error
        return Warehouse(self.spark, self.root).at(self.load)

    def _live(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        self.apply(table)
        return super()._live(table, partitions)

    def _add(self, table: Table, part: TablePart, live: dict[str, list[str]]) -> None:
        """Register `part` in the table metadata.

        Earlier parts are retained if they hold history or rows keyed by a surrogate key, or are
        labeled with a different label.
        """
        retain_all_parts = table.flag or table.surrogate in table.key
        parts = [
            p
            for p in self.parts(table)
            if retain_all_parts or p.label not in (None, part.label)
        ]
        last_key = max(self.last_key(table), part.last_key or 0)
        live = live | {
            part.folder: self._open_slices(table, part.folder) if part.added else []
        }
        origin = self._stored(table).origin
        self.tables[table.path] = TableMetadata(
            table.ddl, (*parts, part), live, last_key, origin
        )

    def _overwrite(
        self, table: Table, live: Mapping[str, list[str]], part: TablePart
    ) -> dict[str, list[str]]:
        """Rewrite partitions without the rows that `part` closed, and return the updated `live`.

        Partitions that have reached `MAX_APPENDS` are compacted in the same write.
        """
        append_counts = Counter(name for names in live.values() for name in names)
        to_rewrite = {
            *part.slices,
            *(name for name, count in append_counts.items() if count >= MAX_APPENDS),
        }
        updated_live = {
            f: [name for name in names if name not in to_rewrite]
            for f, names in live.items()
        }
        if rewrite_paths := self._locate(live, to_rewrite):
            df = self._scan(table, rewrite_paths)
            is_clustered = False
            if part.closed:
                df, is_clustered = self._still_open(table, df, part)
            folder = self._new_folder(table)
            df, partition_cols = _sliced(
                df, self._slice_name(table), gather=not is_clustered
            )
            files.write_parquet(
                df, f"{self.root}/{folder}/{_OPEN_ROWS}", partition_cols
            )
            updated_live[folder] = self._open_slices(table, folder)
        return {folder: names for folder, names in updated_live.items() if names}

    def _still_open(
        self, table: Table, rows: DataFrame, part: TablePart
    ) -> tuple[DataFrame, bool]:
        """Return `rows` without those that `part` closed, and whether this avoids a shuffle.

        Surrogate keys are contiguous, so the bitmap stays small however many of them are closed.
        """
        closed_df = self._scan(table, [f"{self.root}/{part.folder}/{_CLOSED_ROWS}"])
        key = table.surrogate
        last_key = self.last_key(table)
        if (
            table.key == (key,)
            and are_many(part.closed)
            and last_key < MAX_BROADCAST_ID_RANGE
        ):
            flagged_df = flag_in_bitmap(
                rows,
                key,
                build_bitmap(closed_df, key),
                max_bitmap_chunks(last_key),
                CLOSED,
            )
            return flagged_df.filter(f"NOT {CLOSED}").drop(CLOSED), True
        can_broadcast = part.key_bytes <= MAX_BROADCAST_KEY_BYTES
        keys_df = closed_df.select(*table.key).hint(
            "broadcast" if can_broadcast else "merge"
        )
        return lookup(rows, keys_df, table.key, "anti", null_safe=True), can_broadcast

    def _open_slices(self, table: Table, folder: str) -> list[str]:
        if not table.slicing:
            return [""]
        partition_paths = files.glob_paths(
            self.spark, f"{self.root}/{folder}/{_OPEN_ROWS}/{_SLICE}=*"
        )
        return [path.rpartition("=")[2] for path in partition_paths]

    def _new_folder(self, table: Table) -> str:
        return f"{table.path}/{self.load:06d}-{uuid4().hex}"

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        closed: str = "false",
        checked: str = "true",
        label: str | None = None,
        gather: bool = True,
    ) -> TablePart:
        metadata_exprs = [f"{closed} AS {CLOSED}", f"{self.load} AS {_LOAD}"]
        self.align_slices(table, rows)
        conformed_df = conform_to_schema(rows, table, extra=metadata_exprs)
        rows, partition_cols = _sliced(conformed_df, self._slice_name(table), gather)
        is_checked = f"NOT {CLOSED} AND {checked}"
        partition_expr = _SLICE if table.slicing else "''"
        metric_exprs = (
            f"count_if(NOT {CLOSED}) AS added",
            f"count_if({CLOSED}) AS closed",
            f"{violation_counts_sql(table, is_checked)} AS breaches",
            f"{max_lengths_sql(table, is_checked)} AS longest",
            f"max(bigint({table.surrogate or 'NULL'})) AS last_key",
            f"sort_array(collect_set(if({CLOSED}, {partition_expr}, NULL))) AS slices",
            f"coalesce(sum(if({CLOSED}, {_key_size_sql(table)}, 0)), 0) AS key_bytes",
        )
        folder = self._new_folder(table)
        metrics = write_with_metrics(
            rows, f"{self.root}/{folder}", metric_exprs, [CLOSED, *partition_cols]
        )
        return TablePart(folder, self.load, **metrics, label=label)


def _key_size_sql(table: Table) -> str:
    """Build SQL for a row's key size: 8 bytes per column plus its string and binary lengths."""
    var_length_cols = (
        field.name
        for field in table.pick(*table.key)
        if field.type in ("string", "binary")
    )
    return " + ".join(
        [
            str(8 * len(table.key)),
            *(f"zeroifnull(octet_length({c}))" for c in var_length_cols),
        ]
    )


def _sliced(
    rows: DataFrame, name: str | None, gather: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return `rows` with a partition column from the SQL `name`, and the columns to partition by.

    `gather` rebalances the rows so that each task writes few partitions. This also splits skewed
    partitions that are too large for one task, such as one containing a very large order.
    """
    if not name:
        return rows, []
    rows = rows.selectExpr("*", f"{name} AS {_SLICE}")
    return rows.hint("rebalance", _SLICE) if gather else rows, [_SLICE]


class Warehouse:
    """The tables under one root directory. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return self.at(self._last_published())

    def at(self, load: int) -> Snapshot:
        """Return the snapshot as of `load` (time travel). Load 0 is the empty warehouse."""
        if load == 0:
            return Snapshot(self.spark, self.root, 0, None, {}, {})
        if not files.exists(self.spark, _manifest_path(self.root, load)):
            raise NotLoaded(f"{self.root} has no load {load}")
        manifest = json.loads(
            files.read_text(self.spark, _manifest_path(self.root, load))
        )
        tables = {
            path: TableMetadata(
                **metadata
                | {"parts": tuple(TablePart(**part) for part in metadata["parts"])}
            )
            for path, metadata in manifest["tables"].items()
        }
        run_date = manifest["run_date"] and date.fromisoformat(manifest["run_date"])
        return Snapshot(
            self.spark, self.root, load, run_date, tables, manifest["batches"]
        )

    def begin(self) -> Transaction:
        """Begin a transaction for the next load, based on the latest committed snapshot."""
        snapshot = self.latest()
        return Transaction(
            self.spark,
            self.root,
            snapshot.load + 1,
            snapshot.run_date,
            snapshot.tables,
            snapshot.batches,
        )

    def unused_folders(self, keep_loads: int = 1) -> list[str]:
        """List directories not referenced by the last `keep_loads` loads, for retention cleanup.

        They come from failed runs and overwritten tables or partitions. The library never deletes
        them, since a reader may still hold an older snapshot. The directories of an in-progress
        load are listed too.
        """
        latest_load = self._last_published()
        retained_snapshots = (
            self.at(load)
            for load in range(max(latest_load - keep_loads, 0) + 1, latest_load + 1)
        )
        tables = [
            metadata
            for snapshot in retained_snapshots
            for metadata in snapshot.tables.values()
        ]
        referenced = {part.folder for metadata in tables for part in metadata.parts}
        referenced.update(*(metadata.live for metadata in tables))
        all_folders = files.glob_paths(self.spark, f"{self.root}/[a-z]*/*/[0-9]*-*")
        return sorted(
            folder
            for folder in all_folders
            if "/".join(folder.split("/")[-3:]) not in referenced
        )

    def _last_published(self) -> int:
        """Find the latest committed load by exponential search, as load numbers have no gaps."""
        latest_load, step = 0, 1
        while step:
            if files.exists(self.spark, _manifest_path(self.root, latest_load + step)):
                latest_load, step = latest_load + step, step * 2
            else:
                step //= 2
        return latest_load


def _manifest_path(root: str, load: int) -> str:
    return f"{root}/_published/{load:06d}.json"
