"""Versioned Parquet tables with atomic writes.

Spark cannot overwrite a directory it is reading, and a failed overwrite leaves partial data. Each
write therefore goes to a new numbered subdirectory and is committed by Spark's ``_SUCCESS`` marker.
A table is its last committed overwrite plus later appends. Concurrent writers are not supported.

Appends use tiered compaction: 16 appends are compacted into one, then 16 of those, and so on. This
keeps both the directory count and write amplification low over the lifetime of the table.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import count, takewhile
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.sources.folders import Folder

# Subdirectories are named as partitions of this column so Spark can read many in a single scan.
WRITE_COLUMN = "table_write"

_Action = Literal["replace", "append"]
_WRITE_FOLDER_PATTERN = re.compile(
    rf"{WRITE_COLUMN}=(\d+)\.(replace|append)(?:-(\d+))?(?:\.(.+))?"
)
_FOLD = 16


class MergeTarget(Protocol):
    """Interface for the target table of a merge, backed by files or a database."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the table."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""


class Snapshot(NamedTuple):
    """A point-in-time view of a table: rows (None before creation) and folders, newest first."""

    rows: DataFrame | None
    folders: list[str]


class _Write(NamedTuple):
    folder: str
    number: int
    action: _Action
    # First sequence number covered by a compaction. Equal to ``number`` for all other writes.
    since: int
    label: str | None

    @property
    def tier(self) -> int:
        """The compaction tier: how many times this write's rows have been compacted."""
        return next(
            tier
            for tier in count()
            if _FOLD ** (tier + 1) > self.number - self.since + 1
        )


class Table:
    """A versioned Parquet table stored under ``path``.

    If ``initial_df`` is given, it provides the initial contents without being physically copied.

    A write may have a *label*, such as a streaming batch ID. Writing again with the same label
    supersedes the earlier attempt, which makes retries after a failure idempotent.

    Directories superseded by the last ``keep_versions`` overwrites or compactions are retained for
    in-flight readers. Older ones are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_df: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        keep_versions: int = 1,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._origin = initial_df
        self._partition_by = list(partition_by)
        self._keep_versions = keep_versions
        self._made_here: dict[str, StructType] = {}
        self._finished: set[str] = set()
        self._superseded: list[set[str]] = []

    def exists(self) -> bool:
        """Return whether the table has initial data or a committed write."""
        return self._origin is not None or any(self._live_writes())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        df = self.read_if_exists()
        if df is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return df

    def read_if_exists(self, without: str | None = None) -> DataFrame | None:
        """Read the table excluding the write labeled ``without``; return None if nothing remains."""
        return self.snapshot(without).rows

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the latest committed write."""
        return self._read([next(self._live_writes())])

    def snapshot(self, without: str | None = None) -> Snapshot:
        """Return a snapshot of the committed writes, excluding the one labeled ``without``."""
        writes = list(self._live_writes(without))
        df = self._read(writes) if writes else self._origin
        if writes and writes[-1].action == "append" and self._origin is not None:
            df = self._origin.unionByName(df)
        return Snapshot(df, [f"{self.path}/{write.folder}" for write in writes])

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, which must match the table schema. Creates the table if needed."""
        compacted = self._fold(without=label)
        self._write(df, "append", label)
        if compacted:
            self._retire(self._keep_versions)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        is_retry = label is not None and any(
            write.label == label for write in self._live_writes()
        )
        self._write(df, "replace", label)
        # Retain the version a labeled write was derived from, since a retry needs it again.
        if not is_retry:
            self._retire(max(self._keep_versions, label is not None))

    def withdraw(self, label: str) -> None:
        """Roll back the latest write if it is an append with this label."""
        last_write = next(self._live_writes(), None)
        if last_write is not None and (last_write.action, last_write.label) == (
            "append",
            label,
        ):
            self.append(self._read([last_write]).limit(0), label)

    def next_number(self) -> int:
        """Return the sequence number for the next write."""
        return max((write.number for write in self._writes()), default=0) + 1

    def superseded_folders(self) -> list[str]:
        """List the directories of old versions and uncommitted writes, for retention cleanup."""
        live_writes = set(self._live_writes())
        return [
            f"{self.path}/{write.folder}"
            for write in self._writes()
            if write not in live_writes
        ]

    def remove_superseded(self, keep_versions: int = 0) -> None:
        """Delete old versions written by this instance, except the latest ``keep_versions``."""
        while len(self._superseded) > keep_versions:
            for folder in self._superseded.pop(0):
                Folder(self.spark, f"{self.path}/{folder}").remove()
                del self._made_here[folder]
                self._finished.discard(folder)

    def _retire(self, keep_versions: int) -> None:
        live_folders = {write.folder for write in self._live_writes()}
        self._superseded.append(
            self._made_here.keys() - live_folders.union(*self._superseded)
        )
        self.remove_superseded(keep_versions)

    def _fold(self, without: str | None) -> bool:
        """Recursively compact the latest appends while a tier is full; return True if compacted."""
        live_writes = list(self._live_writes(without))
        candidates = list(
            takewhile(
                lambda w: w.action == "append" and w.tier <= live_writes[0].tier,
                live_writes,
            )
        )
        if len(candidates) < _FOLD:
            return False
        # The compacted range also covers earlier attempts that these appends superseded.
        range_start = (
            max((write.number for write in live_writes[len(candidates) :]), default=0)
            + 1
        )
        self._write(self._read(candidates), f"append-{range_start}", None)
        self._fold(without)
        return True

    def _writes(self) -> list[_Write]:
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [_Write(m[0], int(m[1]), m[2], int(m[3] or m[1]), m[4]) for m in matches]

    def _live_writes(self, without: str | None = None) -> Iterator[_Write]:
        """Yield the committed writes that make up the current table, newest first."""
        excluded_labels = {without}
        compacted_from = math.inf
        for write in reversed(self._writes()):
            is_excluded = write.label is not None and write.label in excluded_labels
            if is_excluded or write.number >= compacted_from:
                continue
            if write.folder in self._finished or self._folder.holds(
                f"{write.folder}/_SUCCESS"
            ):
                self._finished.add(write.folder)
                yield write
                if write.action == "replace":
                    return
                excluded_labels.add(write.label)
                compacted_from = write.since

    def _read(self, writes: list[_Write]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if known_schema := self._made_here.get(writes[0].folder):
            reader = reader.schema(known_schema)
        return reader.parquet(*(f"{self.path}/{w.folder}" for w in writes)).drop(
            WRITE_COLUMN
        )

    def _write(self, df: DataFrame, action: str, label: str | None) -> None:
        folder = f"{WRITE_COLUMN}={self.next_number():010d}.{action}"
        if label is not None:
            folder += f".{label}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{folder}", partitionBy=self._partition_by)
        self._made_here[folder] = df.schema
        self._finished.add(folder)
