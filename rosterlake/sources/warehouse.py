"""Named Parquet tables with atomic writes.

Every write goes to a new folder and becomes visible only once a JSON commit record in the table's
`log` references it. A job that fails midway therefore leaves the table unchanged::

    <root>/<table>/log/00000002.json                the folders that make up version 2
    <root>/<table>/rows/write=<id>/season=2024/     the rows added by a write
    <root>/<table>/keys/write=<id>/season=2024/     a merge's delete keys, applied to older rows

Files are never overwritten, and only `purge` deletes them. A table supports one writer at a time
and any number of readers.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake.operators.joins import (
    build_scan_filter,
    apply_bloom_filter,
    prepare_for_skew_join,
)
from rosterlake.session import (
    apply_plan_settings,
    run_concurrently,
    create_scratch_folder,
)
from rosterlake.sources.files import Folder
from rosterlake.sources.views import as_views

_log = logging.getLogger(__name__)

_WRITE = "write"
_TABLE_NAME = re.compile(r"[A-Za-z]\w*", re.ASCII)
# Rows compress to a few bytes each, so only a row limit ensures a file fits in a reader's memory.
_FILE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 2_000_000}


class MissingTableError(LookupError):
    """The named table was never written, or has been dropped."""

    def __str__(self) -> str:
        return f"there is no table {self.args[0]}"


class IdempotencyToken(NamedTuple):
    """Identifies a write (a load, or a stream and its micro-batch) so that retries are no-ops."""

    writer: str
    step: int = 0


@dataclass
class _Version:
    """A commit record. `folders` maps each active folder to its merge key (empty for data)."""

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    committed_at: float = 0.0


def validate_table_name(name: str) -> str:
    """Return `name`, or raise `ValueError` if it is unsafe to use in a path or in SQL."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


class Warehouse:
    """Manages the tables under a root folder. With no root, they last until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        apply_plan_settings(spark)
        self.spark = spark
        self.root = create_scratch_folder(spark) if root is None else root.rstrip("/")
        self._written: dict[str, set[str]] = defaultdict(set)

    def tables(self) -> list[str]:
        names = Folder(self.spark, self.root).names()
        return [
            name for name in names if _TABLE_NAME.fullmatch(name) and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self._current(name).schema is not None

    def version(self, name: str) -> int:
        """Return the table's current version, which equals its number of commits."""
        return self._current(name).number

    def last_step(self, name: str, writer: str) -> int | None:
        """Return the last step that `writer` committed to the table, if any."""
        return self._current(name).marks.get(writer)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame.

        `matching` has a subset of the table's columns and filters the rows with a semi join.
        Partitions it doesn't reference are pruned, and files outside its value range are skipped.
        """
        return self._rows(name, self._existing(name), matching)

    def look_up(self, name: str, matching: DataFrame) -> DataFrame:
        """Like `read`, but for sparse keys: a Bloom filter avoids shuffling most of the table."""
        return self._rows(name, self._existing(name), matching, sieved=True)

    def last_write(self, name: str) -> DataFrame:
        """Return the rows added by the table's latest write."""
        version = self._existing(name)
        latest_folder = max(
            folder for folder, key in version.folders.items() if not key
        )
        return self._rows(name, replace(version, folders={latest_folder: []}), None)

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL over the stored tables by name. `:name` parameters are bound, not interpolated."""
        with as_views(self.spark, {name: self.read(name) for name in self.tables()}):
            return self.spark.sql(query, args=dict(parameters or {}))

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        mark: IdempotencyToken | None = None,
    ) -> None:
        """Append rows. If the table doesn't exist, create it partitioned by `partition_by`."""
        self.merge(name, rows, None, partition_by, mark)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        version = self._current(name)
        self._write(name, _Version(version.number), rows, None, partition_by)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table's data, preserving its schema, partitioning and idempotency tokens."""
        version = self._existing(name)
        version.folders = {}
        self._write(name, version, rows, None, ())

    def merge(
        self,
        name: str,
        rows: DataFrame,
        keys: DataFrame | None,
        partition_by: Sequence[str] = (),
        mark: IdempotencyToken | None = None,
    ) -> None:
        """Upsert atomically: delete the existing rows that match `keys` and insert `rows`.

        `keys` has a subset of the table's columns; as in a join, nulls never match. A key with no
        new rows is a delete. Only the changes are written, regardless of table size.
        """
        version = self._current(name)
        if mark is not None:
            if mark.writer in version.marks and version.marks[mark.writer] >= mark.step:
                _log.info("%s already has step %d of %s", name, mark.step, mark.writer)
                return
            version.marks[mark.writer] = mark.step
        self._write(
            name, version, rows, keys if version.folders else None, partition_by
        )

    def compact(self, name: str) -> None:
        """Compact each partition's appends and merges into one write, so reads are a plain scan.

        Unchanged partitions are neither read nor rewritten. Files are sorted by a merge key to
        enable data skipping in later lookups.
        """
        version = self._existing(name)
        folders_by_partition = defaultdict(dict)
        for folder, key in version.folders.items():
            for entry in Folder(self.spark, self._path(name, folder)).names():
                leaf = f"{folder}/{entry}" if "=" in entry else folder
                folders_by_partition["".join(leaf.split("/")[2:3])][leaf] = key
        to_compact, version.folders = {}, {}
        for folders in folders_by_partition.values():
            # Unpartitioned delete keys can match rows in any partition.
            relevant_folders = folders | folders_by_partition.get("", {})
            is_compacted = list(relevant_folders.values()) == [[]]
            (version.folders if is_compacted else to_compact).update(folders)
        rows = self._rows(name, replace(version, folders=to_compact), None)
        rows = rows.hint("rebalance", *version.partition_by)
        if key := next(filter(None, reversed(to_compact.values())), None):
            rows = rows.sortWithinPartitions(*version.partition_by, *key)
        self._write(name, version, rows, None, ())

    def drop(self, name: str) -> None:
        """Drop a table. Raise `MissingTableError` if it doesn't exist."""
        self._commit(name, _Version(self._existing(name).number))

    def unused_folders(
        self, name: str, retention: timedelta = timedelta(0)
    ) -> list[str]:
        """List superseded or orphaned folders that no version has used within `retention`."""
        latest = version = self._current(name)
        referenced, cutoff = (
            set(version.folders),
            time.time() - retention.total_seconds(),
        )
        while version.number and version.committed_at > cutoff:
            version = self._record(name, version.number - 1)
            referenced |= version.folders.keys()
        parent_folders = {folder.rpartition("/")[0] for folder in referenced} | {
            "rows",
            "keys",
        }

        def find_unused(folder: str) -> Iterator[str]:
            may_be_in_progress = (
                folder.partition(f"/{_WRITE}=")[2] >= f"{latest.number + 1:08d}"
            )
            if folder in parent_folders:
                for entry in Folder(self.spark, self._path(name, folder)).names():
                    yield from find_unused(f"{folder}/{entry}")
            elif folder not in referenced and not may_be_in_progress:
                yield self._path(name, folder)

        return [*find_unused("rows"), *find_unused("keys")]

    def purge(self, retention: timedelta) -> None:
        """Delete the `unused_folders` written by this instance, including those of dropped tables.

        Cleanup of earlier runs is left to the storage owner. No current table version references
        these folders, so a purge is safe to interrupt.
        """
        for name, written_paths in self._written.items():
            for folder in self.unused_folders(name, retention):
                if written_paths & {folder, folder.rpartition("/")[0]}:
                    Folder(self.spark, folder).remove()
                    written_paths.discard(folder)

    def _rows(
        self,
        name: str,
        version: _Version,
        matching: DataFrame | None,
        sieved: bool = False,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths_by_key = defaultdict(list)
        for folder, key in version.folders.items():
            paths_by_key[tuple(key)].append(self._path(name, folder))
        scan_filter = (
            None
            if matching is None
            else build_scan_filter(matching, version.partition_by)
        )

        def scan(kind: str, paths: list[str], columns: Sequence[str]) -> DataFrame:
            fields = [
                *(schema[column] for column in columns),
                StructField(_WRITE, StringType()),
            ]
            reader = self.spark.read.schema(StructType(fields))
            df = reader.option("basePath", self._path(name, kind)).parquet(*paths)
            return scan_filter(df) if scan_filter else df

        rows = scan("rows", paths_by_key.pop((), []), schema.names)
        if sieved:
            cast_keys = [
                matching[key].cast(schema[key].dataType) for key in matching.columns
            ]
            rows = apply_bloom_filter(rows, matching.select(cast_keys))
        if matching is not None:
            rows = rows.join(
                prepare_for_skew_join(matching), matching.columns, "left_semi"
            )
        for key, paths in paths_by_key.items():
            deletes = scan("keys", paths, key)
            keys_match = [rows[column] == deletes[column] for column in key]
            rows = rows.join(
                deletes, [*keys_match, rows[_WRITE] < deletes[_WRITE]], "left_anti"
            )
        return rows.select(schema.names)

    def _write(
        self,
        name: str,
        version: _Version,
        rows: DataFrame,
        keys: DataFrame | None,
        partition_by: Sequence[str],
    ) -> None:
        if _WRITE in map(str.lower, rows.columns):
            raise ValueError(f"the column name {_WRITE!r} is reserved")
        if version.schema is None:
            version.schema, version.partition_by = rows.schema.jsonValue(), list(
                partition_by
            )
        dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(version.schema)
        }
        key_dtypes = [] if keys is None else keys.dtypes
        if dict(rows.dtypes) != dtypes or not dtypes.items() >= set(key_dtypes):
            raise ValueError(
                f"{name} has the columns {dtypes}, not {rows.dtypes} with key {key_dtypes}"
            )

        folder = f"{_WRITE}={version.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        writes = []
        for kind, df in {"rows": rows, "keys": keys}.items():
            if df is not None:
                path = self._path(name, kind, folder)
                partition_cols = version.partition_by
                partition_cols = (
                    partition_cols if set(partition_cols) < set(df.columns) else []
                )
                writer = df.write.options(**_FILE_OPTIONS).partitionBy(*partition_cols)
                writes.append(partial(writer.parquet, path))
                version.folders[f"{kind}/{folder}"] = (
                    df.columns if kind == "keys" else []
                )
                self._written[name].add(path)
        run_concurrently(self.spark, writes)
        self._commit(name, version)

    def _commit(self, name: str, version: _Version) -> None:
        version.number, version.committed_at = version.number + 1, time.time()
        log = Folder(self.spark, self._path(name, "log"))
        log.publish_text(_log_file_name(version.number), json.dumps(asdict(version)))
        _log.info("%s is at version %d", self._path(name), version.number)

    def _current(self, name: str) -> _Version:
        """Find the latest commit. Versions are contiguous, so exponential search avoids a listing."""
        log = Folder(self.spark, self._path(name, "log"))
        number, stride = 0, 1
        while stride:
            if log.contains(_log_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self._record(name, number)

    def _record(self, name: str, number: int) -> _Version:
        log = Folder(self.spark, self._path(name, "log"))
        return (
            _Version(**json.loads(log.read_text(_log_file_name(number))))
            if number
            else _Version()
        )

    def _existing(self, name: str) -> _Version:
        version = self._current(name)
        if version.schema is None:
            raise MissingTableError(name)
        return version

    def _path(self, name: str, *parts: str) -> str:
        return "/".join([self.root, validate_table_name(name), *parts])


def _log_file_name(number: int) -> str:
    return f"{number:08d}.json"
