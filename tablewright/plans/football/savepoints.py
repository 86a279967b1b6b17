"""Named warehouse snapshots for diffing, or for rolling back after a bad batch or delete.

Stored rows are immutable, so a savepoint records only each table's part names and load receipt.
Creating or restoring one copies no data, and a diff reads only the parts that differ.
"""

import json
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import union_labelled
from tablewright.plans.football.schema import SHEET_SCHEMAS, warehouse_ddl
from tablewright.plans.football.warehouse import (
    RECEIPT,
    SAME_AS,
    read_receipt,
    revision,
)
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.storage import exists, read_text, write_text
from tablewright.sources.parquet import append_to_parts, list_version_parts
from tablewright.sources.versions import (
    MARKER,
    get_current_version,
    publish_version,
    version_name,
)

SAVEPOINTS_FILE = "savepoints.json"


class TableState(NamedTuple):
    """A table snapshot: the version names of its data parts, its receipt and its `revision`."""

    parts: list[str]
    receipt: dict
    revision: str | None

    @classmethod
    def now(cls, spark: SparkSession, warehouse: str, name: str) -> "TableState":
        """Return the current state of a table."""
        current_version = get_current_version(spark, f"{warehouse}/tables/{name}")
        parts = (
            list(map(version_name, list_version_parts(spark, current_version)))
            if current_version
            else []
        )
        current_revision = revision(spark, warehouse, name) or None
        return cls(parts, read_receipt(spark, warehouse, name), current_revision)

    def folders(self, warehouse: str, name: str) -> list[str]:
        """Return the paths of the table's data and quarantine parts."""
        quarantine_parts = self.receipt.get("quarantines", [])
        return [
            *(f"{warehouse}/tables/{name}/{part}" for part in self.parts),
            *(f"{warehouse}/quarantine/{name}/{part}" for part in quarantine_parts),
        ]


def read_savepoints(
    spark: SparkSession, warehouse: str
) -> dict[str, dict[str, TableState]]:
    """Return the table states of every savepoint, oldest savepoint first."""
    version = get_current_version(spark, f"{warehouse}/savepoints")
    raw_savepoints = (
        json.loads(read_text(spark, f"{version}/{SAVEPOINTS_FILE}")) if version else {}
    )
    return {
        savepoint: {name: TableState(*state) for name, state in tables.items()}
        for savepoint, tables in raw_savepoints.items()
    }


def take_savepoint(spark: SparkSession, warehouse: str, savepoint: str) -> None:
    """Create a savepoint of the current warehouse state if the name does not already exist.

    An existing savepoint is never overwritten, so a retried job keeps its original restore point.
    """
    savepoints = read_savepoints(spark, warehouse)
    if savepoint not in savepoints:
        states = map_concurrently(
            spark, partial(TableState.now, spark, warehouse), SHEET_SCHEMAS
        )
        _publish(
            spark, warehouse, savepoints | {savepoint: dict(zip(SHEET_SCHEMAS, states))}
        )


def release_savepoint(spark: SparkSession, warehouse: str, savepoint: str) -> None:
    """Drop a savepoint, making the versions that only it references eligible for cleanup."""
    savepoints = read_savepoints(spark, warehouse)
    if savepoints.pop(savepoint, None):
        _publish(spark, warehouse, savepoints)


def roll_back(spark: SparkSession, warehouse: str, savepoint: str) -> None:
    """Restore every table and its quarantine to a savepoint.

    Later batches no longer count as loaded and can be reloaded. No data is deleted, so a later
    savepoint can still be restored. Child tables are restored before their parents, so reverting
    batches never exposes orphaned rows. If interrupted, rerun this before any other job.
    """
    states = _load_savepoint(spark, warehouse, savepoint)
    required_paths = (
        path
        for name, state in states.items()
        for path in state.folders(warehouse, name)
    )
    if missing_paths := [
        path for path in required_paths if not exists(spark, f"{path}/{MARKER}")
    ]:
        raise FileNotFoundError(
            f"Savepoint {savepoint!r} needs {', '.join(missing_paths)}"
        )
    for name in reversed(SHEET_SCHEMAS):
        saved = states[name]
        current = TableState.now(spark, warehouse, name)
        if (saved.revision, saved.receipt) != (current.revision, current.receipt):
            metadata = {
                RECEIPT: json.dumps(saved.receipt),
                SAME_AS: saved.revision or "",
            }
            empty_df = local_frame(spark, [], warehouse_ddl(name))
            append_to_parts(
                empty_df, f"{warehouse}/tables/{name}", saved.parts, metadata
            )


def changed_rows(
    spark: SparkSession, warehouse: str, savepoint: str, name: str
) -> DataFrame:
    """Return rows inserted or deleted since a savepoint, with their net count delta as `change`.

    An updated row appears twice: the old values with -1 and the new values with 1.
    """
    saved_parts = {*_load_savepoint(spark, warehouse, savepoint)[name].parts}
    current_parts = {*TableState.now(spark, warehouse, name).parts}
    schema = warehouse_ddl(name)

    def read_with_sign(parts: Collection[str], sign: int) -> DataFrame:
        paths = [f"{warehouse}/tables/{name}/{part}" for part in parts]
        read_parquet = spark.read.schema(schema).parquet
        df = read_parquet(*paths) if paths else local_frame(spark, [], schema)
        return df.withColumn("change", F.lit(sign).cast("bigint"))

    added_df = read_with_sign(current_parts - saved_parts, 1)
    if saved_parts <= current_parts:
        return added_df
    changes_df = union_all([added_df, read_with_sign(saved_parts - current_parts, -1)])
    net_changes_df = changes_df.groupBy(*added_df.columns[:-1]).agg(
        F.sum("change").alias("change")
    )
    return net_changes_df.filter("change != 0")


def count_changes(spark: SparkSession, warehouse: str, savepoint: str) -> DataFrame:
    """Count the rows inserted (`gained`) and deleted (`lost`) per table since a savepoint."""
    delta_exprs = {"gained": "change", "lost": "-change"}
    agg_exprs = [
        f"coalesce(sum(greatest({expr}, 0)), 0) AS {alias}"
        for alias, expr in delta_exprs.items()
    ]
    get_changes = partial(changed_rows, spark, warehouse, savepoint)
    return union_labelled(
        {name: get_changes(name).selectExpr(*agg_exprs) for name in SHEET_SCHEMAS},
        "table_name",
    )


def _load_savepoint(
    spark: SparkSession, warehouse: str, savepoint: str
) -> dict[str, TableState]:
    savepoints = read_savepoints(spark, warehouse)
    if savepoint not in savepoints:
        raise ValueError(f"No savepoint {savepoint!r}; there are {list(savepoints)}")
    return savepoints[savepoint]


def _publish(spark: SparkSession, warehouse: str, savepoints: Mapping) -> None:
    def write(version: str) -> None:
        write_text(spark, f"{version}/{SAVEPOINTS_FILE}", json.dumps(savepoints))

    publish_version(spark, f"{warehouse}/savepoints", write)
