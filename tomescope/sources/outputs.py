"""Versioned outputs with atomic commits.

Spark's `overwrite` mode deletes before it writes, so a failed job would leave nothing readable.
Instead, each write goes to a new folder under `data/`, and a small numbered file under `commits/`
then lists the folders that make up the output. Readers use the latest commit. Nothing is
overwritten or deleted. Each output supports one writer at a time; a replacement that conflicts
with a concurrent commit fails instead of discarding the other writer's changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, lit
from pyspark.sql.types import StructType

from tomescope.functions.expressions import case_when
from tomescope.operators.ordering import first_per_key
from tomescope.operators.relational import build_key_filter
from tomescope.sources import filesystem

DELETED = "_deleted"
# Incremental jobs compact a table once its change sets reach this fraction of the base data size.
COMPACTION_THRESHOLD = 0.5

Audit = Callable[[DataFrame], None]


class MissingOutputError(FileNotFoundError):
    """Raised when a required output has not been published by an upstream job."""


class StaleOutputError(RuntimeError):
    """Raised when an output was built from an outdated version of its input."""


@dataclass(frozen=True)
class Commit:
    """One version of an output: its base data folder followed by any change sets, oldest first."""

    number: int
    folders: list[str]
    schema: dict | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def version(self) -> str:
        """A version identifier that is unique across all outputs."""
        return f"{self.folders[0]}@{self.number}"


class Output:
    """A folder of arbitrary files, such as a saved model, that is replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def exists(self) -> bool:
        return self._has_commit(1)

    def current(self) -> Commit:
        commit_number = self._last_number()
        if commit_number == 0:
            raise MissingOutputError(f"nothing has been published at {self.root}")
        return Commit(
            **json.loads(
                filesystem.read_text(self.spark, self._commit_path(commit_number))
            )
        )

    def path(self) -> str:
        """Return the path to the current commit's base data folder."""
        return self.locate(self.current().folders[0])

    def locate(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block succeeds."""
        commit_number = self._last_number() + 1
        folder = self._new_folder()
        yield self.locate(folder)
        self._commit(Commit(commit_number, [folder], notes=notes))

    def source(self) -> str | None:
        """Return the input version that the current output was built from, if recorded."""
        return self.current().notes.get("source") if self.exists() else None

    def require_built_from(self, source: Output) -> None:
        if self.current().notes.get("source") != source.current().version:
            raise StaleOutputError(
                f"{self.root} was not built from the current {source.root}"
            )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes, for cleanup by a retention policy."""
        referenced = {folder.split("/")[1] for folder in self.current().folders}
        names = filesystem.list_names(self.spark, self.locate("data"))
        return [self.locate(f"data/{name}") for name in names if name not in referenced]

    @staticmethod
    def _new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"

    def _commit(self, commit: Commit) -> None:
        filesystem.create_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:010d}.json"

    def _has_commit(self, commit_number: int) -> bool:
        return filesystem.exists(self.spark, self._commit_path(commit_number))

    def _last_number(self) -> int:
        """Return the latest commit number. Numbers are contiguous, so a binary search avoids listing all commits."""
        low, high = 0, 1
        while self._has_commit(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has_commit(mid) else (low, mid)
        return low


class Table(Output):
    """A Parquet or JSON table that is replaced atomically."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        super().__init__(spark, root)
        self.file_format = file_format

    def replace(
        self,
        rows: DataFrame,
        audit: Audit | None = None,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Replace the table with `rows` and return the stored rows. Nothing is committed if `audit` raises."""
        commit_number = self._last_number() + 1
        folder = self._write(rows, partition_by)
        stored = self._scan(folder, rows.schema)
        if audit:
            audit(stored)
        self._commit(Commit(commit_number, [folder], rows.schema.jsonValue(), notes))
        return stored

    def read(self) -> DataFrame:
        commit = self.current()
        return self._scan(commit.folders[0], StructType.fromJson(commit.schema))

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._new_folder()
        writer = rows.write.format(self.file_format).option("ignoreNullFields", False)
        writer.save(self.locate(folder), partitionBy=list(partition_by) or None)
        return folder

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            self.locate(folder), self.file_format, schema
        ).select(schema.names)


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Writes store only the changed rows; reads merge those change sets with the base data.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, max_change_sets: int = 16
    ):
        super().__init__(spark, root)
        self.key = key
        self.max_change_sets = max_change_sets

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtering to `keys` before merging the base data and change sets."""
        commit = self.current()
        key_filter = (
            (lambda rows: rows)
            if keys is None
            else build_key_filter(keys.select(self.key))
        )
        schema = StructType.fromJson(commit.schema)
        rows = key_filter(self._scan(commit.folders[0], schema))
        if len(commit.folders) > 1:
            changes = key_filter(self._changes(commit))
            unchanged = rows.join(changes.select(self.key), self.key, "left_anti")
            rows = unchanged.unionByName(
                self._newest(changes).filter(~col(DELETED)).drop(DELETED)
            )
        return rows.select(schema.names)

    def changed_since(self, version: str) -> DataFrame | None:
        """Return the current rows for all keys written after `version`, possibly including some written earlier.

        Returns None if the table has been replaced since that version.
        """
        commit = self.current()
        base_folder, _, commit_number = version.partition("@")
        if base_folder == commit.folders[0]:
            new_commit_count = commit.number - int(commit_number)
        elif version == commit.notes.get("compacts"):
            new_commit_count = len(commit.folders) - 1
        else:
            return None
        if new_commit_count == 0:
            return self.read().limit(0)
        return (
            self._newest(self._changes(commit, new_commit_count))
            .filter(~col(DELETED))
            .drop(DELETED)
        )

    def upsert(
        self, rows: DataFrame, audit: Audit | None = None, **notes: Any
    ) -> DataFrame:
        """Upsert `rows`, which must have unique keys, and return the stored rows.

        A row with `DELETED` set to true deletes its key. Nothing is committed if `audit` raises.
        """
        folder = self.stage(rows)
        stored = self._scan(folder, rows.schema)
        if audit:
            audit(stored)
        self.apply(folder, **notes)
        return stored

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write an uncommitted change set, sorted by key, and return its folder."""
        return self._write(
            self._as_changes(rows).sortWithinPartitions(*partition_by, self.key),
            partition_by,
        )

    def apply(self, folder: str, **notes: Any) -> None:
        """Commit a staged folder or one of its partitions. Existing notes are preserved unless overridden."""
        previous = self.current()
        folders = (
            self._folded(previous)
            if len(previous.folders) > self.max_change_sets
            else previous.folders
        )
        self._commit(
            Commit(
                previous.number + 1,
                [*folders, folder],
                previous.schema,
                {**previous.notes, **notes},
            )
        )

    def compact(self, min_share: float = 0.0) -> None:
        """Merge change sets into the base data once they reach `min_share` of its size, making reads plain scans."""
        commit = self.current()
        base_size, *change_sizes = self._sizes(commit.folders)
        if change_sizes and sum(change_sizes) >= min_share * base_size:
            self.replace(
                self.read().sortWithinPartitions(self.key),
                **commit.notes | {"compacts": commit.version},
            )

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [
            filesystem.size_in_bytes(self.spark, self.locate(folder))
            for folder in folders
        ]

    def _folded(self, commit: Commit) -> list[str]:
        """Merge the latest change sets until the next exceeds their total size, to limit write amplification."""
        sizes = self._sizes(commit.folders[:0:-1])
        count = min(2, len(commit.folders) - 1)
        while count < len(sizes) and sizes[count] <= sum(sizes[:count]):
            count += 1
        return [
            *commit.folders[:-count],
            self._write(self._newest(self._changes(commit, count))),
        ]

    @staticmethod
    def _as_changes(rows: DataFrame) -> DataFrame:
        return rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))

    def _changes(self, commit: Commit, limit: int | None = None) -> DataFrame:
        """Read all change sets, or the latest `limit`, in one scan. `_age` is the number of newer change sets."""
        folders = commit.folders[:0:-1][:limit]
        path = col("_metadata.file_path")
        age = case_when(
            (path.contains(f"/{folder}/"), age) for age, folder in enumerate(folders)
        )
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema).add(DELETED, "boolean")
        )
        return reader.parquet(*map(self.locate, folders)).withColumn("_age", age)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, [self.key], [asc("_age")]).drop("_age")
