"""Idempotent Parquet sinks that commit each micro-batch exactly once.

Each batch is published under its ID, with a manifest of the earlier parts that are still active.
The next batch looks up that manifest by path, so it never lists the table's history. After a
restart, Spark replays the last batch with the same ID and rows; if it is already committed, the
write is a no-op.

Compaction is tiered: a batch that would bring a level to `PARTS_PER_LEVEL` parts merges them into
one part at the next level. After n batches, both the number of active parts and the number of
rewrites per row are O(log n).
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import exists, read_text
from tablewright.sources.parquet import publish_with_metadata
from tablewright.sources.versions import get_current_version

PARTS_PER_LEVEL = 8
STATE = "_live.json"


class _TablePart(NamedTuple):
    """A data directory, relative to the table root, and its compaction level."""

    path: str
    level: int


@dataclass(frozen=True)
class _BatchTable:
    """Base class for micro-batch sinks. Batch IDs must be consecutive from 0, as in a stream."""

    folder: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts_after(spark, self._last_batch(spark))
        rows = self._rows_of(spark, parts)
        return self._reduce(rows) if len(parts) > 1 else rows

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return rows

    def _add(self, rows: DataFrame, batch: int) -> None:
        spark, level = rows.sparkSession, 0
        if get_current_version(spark, self._batch_folder(batch)):
            return
        kept = active = self._parts_after(spark, batch - 1)
        while sum(part.level == level for part in kept) >= PARTS_PER_LEVEL - 1:
            kept, level = [part for part in kept if part.level > level], level + 1
        self._publish(
            self._rows_of(spark, active[len(kept) :]).unionByName(rows),
            batch,
            kept,
            level,
        )

    def _publish(
        self, rows: DataFrame, batch: int, kept: list[_TablePart], level: int
    ) -> None:
        manifest = json.dumps({"kept": kept, "level": level})
        publish_with_metadata(
            self._reduce(rows), self._batch_folder(batch), {STATE: manifest}
        )

    def _parts_after(self, spark: SparkSession, batch: int) -> list[_TablePart]:
        if batch < 0:
            return []
        version = get_current_version(spark, self._batch_folder(batch))
        if version is None:
            raise FileNotFoundError(f"{self.folder} lacks batch {batch} of its stream")
        manifest = json.loads(read_text(spark, f"{version}/{STATE}"))
        batch_part = _TablePart(
            version.removeprefix(f"{self.folder}/"), manifest["level"]
        )
        return [*map(_TablePart._make, manifest["kept"]), batch_part]

    def _last_batch(self, spark: SparkSession) -> int:
        """Return the last committed batch ID, or -1, using exponential search to avoid listing."""
        last, step = -1, 1
        while step:
            if exists(spark, self._batch_folder(last + step)):
                last, step = last + step, 2 * step
            else:
                step //= 2
        return (
            last
            if last < 0 or get_current_version(spark, self._batch_folder(last))
            else last - 1
        )

    def _batch_folder(self, batch: int) -> str:
        return f"{self.folder}/{batch:012d}"

    def _rows_of(self, spark: SparkSession, parts: list[_TablePart]) -> DataFrame:
        if not parts:
            return local_frame(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{p.path}" for p in parts)
        )


class AppendTable(_BatchTable):
    """An append-only table written one batch at a time."""

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        self._add(rows, batch)


@dataclass(frozen=True)
class MergeTable(_BatchTable):
    """A keyed, merge-on-read table.

    `merge` must reduce rows to one per key and give the same result however they are batched.
    Each batch is stored as a merged delta, so upsert cost scales with the batch, not the table.
    """

    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Merge a batch's rows into the table, unless the batch is already committed."""
        self._add(rows, batch)

    def consolidate(self, spark: SparkSession) -> DataFrame:
        """Compact the table to one row per key in the last batch's folder, and return it."""
        batch = self._last_batch(spark)
        parts = self._parts_after(spark, batch)
        if len(parts) > 1:
            self._publish(self._rows_of(spark, parts), batch, [], parts[0].level + 1)
        return self.read(spark)

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows)
