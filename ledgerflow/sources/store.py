"""Parquet tables with atomic writes that do not require a transactional table format.

Every write goes to a new directory, ``<store>/<table>/<number>-<mode>-<tag>``, and is committed
only once it is complete and has its ``_SUCCESS`` marker. An interrupted job therefore leaves either
the old or the new table version, and a DataFrame read before a write keeps its snapshot. A file or
directory ``<store>/<table>.parquet`` holds the table's initial data. Committed writes are never
overwritten or deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from ledgerflow.operators.relational import first_per_key, split_by_bloom_filter
from ledgerflow.schemas import TRANSACTIONS, Table
from ledgerflow.session import new_work_dir
from ledgerflow.sources.filesystem import (
    create_empty_file,
    resolve_existing_dir,
    glob,
    has_rows,
    remove_dir,
    get_dir_size,
)

# Merges are applied on read; above this count, they are compacted into a single "fold" write.
MAX_PENDING_MERGES = 24

# Spark broadcasts the keys of small merges. Above this size it might shuffle the whole table
# instead, so a Bloom filter first splits off the rows that the merges cannot affect.
MAX_SMALL_MERGE_BYTES = 10 << 20

# Sort expressions for compaction, used where the table has the column. Ingest jobs look up rows by
# date, except for transactions, which they look up by id only.
_CLUSTERING_EXPRS = {
    "date": "trunc(date, 'month')",
    "owner_id": "owner_id",
    "isin": "isin",
}

_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_FOLD = "fold"
_CHANGE_TYPES = (_MERGE, _FOLD)

_log = logging.getLogger(__name__)


class Write(NamedTuple):
    """A committed write to a table."""

    table: str
    number: int
    mode: str
    path: str

    @classmethod
    def found_at(cls, path: str) -> Write:
        """Parse a write from an initial Parquet path or a ``_SUCCESS`` marker path."""
        if path.endswith(".parquet"):
            return cls(
                path.rpartition("/")[2].removesuffix(".parquet"), 0, _REPLACE, path
            )
        write_dir = path.removesuffix("/_SUCCESS")
        table, name = write_dir.split("/")[-2:]
        version, mode, _ = name.split("-")
        return cls(table, int(version), mode, write_dir)


def _filter_unchanged_rows(
    df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` has no later change in ``changes_df``."""
    changed_keys_df = changes_df.selectExpr(
        *(f"{name} AS _changed_{name}" for name in key), "_number AS _at"
    )
    key_conditions = [col(name).eqNullSafe(col(f"_changed_{name}")) for name in key]
    return df.join(
        changed_keys_df, [*key_conditions, expr("_at > coalesce(_number, 0)")], "anti"
    )


class Store:
    """A directory of tables, each read and written with its declared schema."""

    def __init__(
        self, spark: SparkSession, path: str, inherited_writes: Sequence[Write] = ()
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._inherited = tuple(inherited_writes)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open a store whose directory must exist, so a mistyped path is not read as empty."""
        return cls(spark, resolve_existing_dir(spark, path))

    def working_copy(self) -> Store:
        """Return a shallow clone of this store that writes to the shared work directory.

        No data is copied, and later writes to either store are not visible in the other.
        """
        return Store(
            self.spark, new_work_dir(self.spark), [*self._inherited, *self._own("*")]
        )

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the current table version; empty if it was never written."""
        return [write.path for write in self._current(table)]

    def read(self, table: Table) -> DataFrame:
        """Read the current table version; empty if it was never written."""
        writes = self._current(table)
        merges = [write for write in writes if write.mode in _CHANGE_TYPES]
        if not merges:
            return self._scan(table.ddl, writes)
        base_df = self._scan_marked(
            table, [write for write in writes if write.mode not in _CHANGE_TYPES]
        )
        changes_df = self._scan_marked(table, merges)
        if (
            sum(get_dir_size(self.spark, write.path) for write in merges)
            <= MAX_SMALL_MERGE_BYTES
        ):
            unchanged_df = _filter_unchanged_rows(base_df, changes_df, table.key)
            latest_df = self._latest(table, merges)
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                base_df, changes_df, table.key, changes_df.count()
            )
            unchanged_df = unmatched_df.unionByName(
                _filter_unchanged_rows(candidates_df, changes_df, table.key)
            )
            # Nothing supersedes the last merge, so its rows need no deduplication.
            latest_df = self._latest(table, merges[-1:])
            if len(merges) > 1:
                earlier_df = _filter_unchanged_rows(
                    self._latest(table, merges[:-1]), latest_df, table.key
                )
                latest_df = latest_df.unionByName(earlier_df)
        return unchanged_df.unionByName(latest_df.filter("NOT _removed")).drop(
            "_number", "_removed"
        )

    def top(self, table: Table, column: str = "id") -> DataFrame:
        """Return a subset of the table that contains the maximum value of ``column``.

        If values increase with each write, as generated ids do, only the last write is read. Its
        maximum is pushed down as a filter, and Parquet statistics skip all older files.
        """
        writes = self._current(table)
        df = self.read(table)
        if len(writes) < 2:
            return df
        last_write_df = self._scan_marked(table, writes[-1:]).filter(
            "_removed IS NOT TRUE"
        )
        lower_bound = last_write_df.agg(F.max(column)).first()[0]
        return df if lower_bound is None else df.filter(col(column) >= lower_bound)

    def highest(self, table: Table, column: str) -> int:
        """Return the maximum value of a numeric column, or 0 if there is none."""
        if not self.paths(table):
            return 0
        return self.top(table, column).agg(F.max(column)).first()[0] or 0

    def appended(self, table: Table) -> DataFrame:
        """Return all rows appended in this store's own directory, ignoring later changes."""
        writes = self._own(table.name)
        return self._scan(
            table.ddl, [write for write in writes if write.mode == _APPEND]
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows whose keys must not already be in the table. Returns the written rows."""
        write = self._next(table, _APPEND)
        return self._save(
            table, table.conform(df, f"{write.number}L AS _number"), write
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``. Returns the written rows."""
        write = self._next(table, _REPLACE)
        return self._save(table, table.conform(df), write)

    def merge(
        self, table: Table, df: DataFrame, remove: Column | None = None
    ) -> DataFrame:
        """Upsert ``df`` by the table's key, deleting the rows for which ``remove`` is true.

        Keys in ``df`` must be unique. Only ``df`` is written, so the cost scales with the change
        rather than the table. The merge is idempotent. Returns the written rows.
        """
        write = self._next(table, _MERGE)
        metadata_cols = {
            "_number": lit(write.number).cast("bigint"),
            "_removed": lit(False) if remove is None else remove.eqNullSafe(True),
        }
        merged_df = self._save(
            table, table.conform(df.withColumns(metadata_cols), *metadata_cols), write
        )
        pending_merges = [
            write for write in self._current(table) if write.mode in _CHANGE_TYPES
        ]
        if len(pending_merges) > MAX_PENDING_MERGES:
            self._save(
                table, self._latest(table, pending_merges), self._next(table, _FOLD)
            )
        return merged_df

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single write, sorted so that common filters can skip files.

        No batch or streaming job runs this automatically. The key comes last in the sort order,
        which lets a large household span many files.
        """
        clustering = {} if table is TRANSACTIONS else _CLUSTERING_EXPRS
        clustering_cols = [
            expr(sql) for name, sql in clustering.items() if name in table.columns
        ]
        self.replace(table, self.read(table).orderBy(*clustering_cols, *table.key))

    def superseded(self, table: Table) -> list[str]:
        """Return the paths that new readers no longer need, for a retention policy to delete."""
        current_paths = self.paths(table)
        return [
            write.path
            for write in self._own(table.name)
            if write.path not in current_paths
        ]

    def _own(self, name: str) -> list[Write]:
        pattern = f"{self.path}/{{{name}.parquet,{name}/[0-9]*-*-*/_SUCCESS}}"
        return sorted(map(Write.found_at, glob(self.spark, pattern)))

    def _current(self, table: Table) -> list[Write]:
        """Return the writes from the last replace onward, excluding already compacted merges."""
        inherited_writes = [
            write for write in self._inherited if write.table == table.name
        ]
        writes = inherited_writes + self._own(table.name)
        replace_indices = [
            index for index, write in enumerate(writes) if write.mode == _REPLACE
        ]
        last_fold_version = max(
            (write.number for write in writes if write.mode == _FOLD), default=0
        )
        active_writes = writes[max(replace_indices, default=0) :]
        return [
            write
            for write in active_writes
            if write.mode not in _CHANGE_TYPES or write.number >= last_fold_version
        ]

    def _next(self, table: Table, mode: str) -> Write:
        version = 1 + max((write.number for write in self._current(table)), default=0)
        dir_name = f"{version:010d}-{mode}-{uuid.uuid4().hex[:8]}"
        return Write(table.name, version, mode, f"{self.path}/{table.name}/{dir_name}")

    def _save(self, table: Table, df: DataFrame, write: Write) -> DataFrame:
        """Write ``df`` to a new directory and commit it. Empty appends and merges are discarded."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(write.path, compression="zstd")
        if write.mode != _REPLACE and not has_rows(self.spark, write.path):
            remove_dir(self.spark, write.path)
            return self._scan(table.ddl, [])
        create_empty_file(self.spark, f"{write.path}/_SUCCESS")
        _log.info("%s: %s written to %s", table.name, write.mode, write.path)
        return self._scan(table.ddl, [write])

    def _latest(self, table: Table, merges: Sequence[Write]) -> DataFrame:
        """Return the latest change for each key across ``merges``."""
        changes_df = self._scan_marked(table, merges)
        if len(merges) == 1:
            return changes_df
        return first_per_key(changes_df, table.key, [desc("_number")])

    def _scan_marked(self, table: Table, writes: Sequence[Write]) -> DataFrame:
        return self._scan(f"{table.ddl}, _number bigint, _removed boolean", writes)

    def _scan(self, ddl: str, writes: Sequence[Write]) -> DataFrame:
        if not writes:
            return self.spark.sql(
                f"SELECT inline(array()::array<struct<{ddl}>>) LIMIT 0"
            )
        return self.spark.read.schema(ddl).parquet(*(write.path for write in writes))
