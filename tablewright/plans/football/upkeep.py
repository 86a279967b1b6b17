"""Warehouse maintenance: compact small parts to keep reads fast, and find unreferenced versions.

Each batch appends a part to every table and quarantine. Compaction merges the recent, small parts
and leaves the large ones in place, so part sizes decrease geometrically. Both the part count and
write amplification then grow only logarithmically with the number of batches.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.football.savepoints import read_savepoints
from tablewright.plans.football.schema import SHEET_SCHEMAS, warehouse_ddl
from tablewright.plans.football.warehouse import (
    RECEIPT,
    SAME_AS,
    quarantine_parts,
    read_receipt,
    refused_rows,
    revision,
)
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import get_size_bytes
from tablewright.sources.parquet import (
    append_to_parts,
    publish_part,
    list_version_parts,
)
from tablewright.sources.versions import (
    get_current_version,
    list_versions,
    version_name,
)

# Compaction skips a part while its row count exceeds this multiple of all later parts combined.
MERGE_RATIO = 2
VERSIONS_SCHEMA = "table_name string, path string, bytes bigint, is_needed boolean"


def compact_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Compact the small parts of every loaded table and its quarantine without a shuffle.

    Row data and the record of loaded batches are preserved. A table and its quarantine are
    committed atomically, so a failure leaves each table either unchanged or fully compacted. Like
    a load, this requires exclusive write access to the warehouse. No files are deleted; use
    `list_stored_versions` to find the versions that are safe to remove.
    """
    map_concurrently(spark, partial(_compact_table, spark, warehouse), SHEET_SCHEMAS)


def list_stored_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """List every table and quarantine version, flagging the referenced ones with `is_needed`.

    References from savepoints count too. Unreferenced versions are superseded or uncommitted, and
    can be deleted while no job is running.
    """
    savepoint_states = read_savepoints(spark, warehouse).values()

    def list_table_versions(name: str) -> list[tuple]:
        table_path = f"{warehouse}/tables/{name}"
        quarantine_path = f"{warehouse}/quarantine/{name}"
        current_version = get_current_version(spark, table_path)
        referenced_paths = {
            *(list_version_parts(spark, current_version) if current_version else []),
            *quarantine_parts(spark, warehouse, name),
            *(
                path
                for states in savepoint_states
                for path in states[name].folders(warehouse, name)
            ),
            get_current_version(spark, table_path, holding=RECEIPT),
        }
        paths = (
            f"{root}/{version}"
            for root in (table_path, quarantine_path)
            for version in list_versions(spark, root)
        )
        return [
            (name, path, get_size_bytes(spark, path), path in referenced_paths)
            for path in paths
        ]

    rows_per_table = map_concurrently(spark, list_table_versions, SHEET_SCHEMAS)
    return local_frame(
        spark, (row for rows in rows_per_table for row in rows), VERSIONS_SCHEMA
    )


def count_parts_to_keep(row_counts: Sequence[int]) -> int:
    """Return how many of the oldest parts to keep, leaving either zero or at least two to merge."""
    remaining_rows = sum(row_counts)
    for index, row_count in enumerate(row_counts[:-1]):
        remaining_rows -= row_count
        if row_count <= MERGE_RATIO * remaining_rows:
            return index
    return len(row_counts)


def _compact_table(spark: SparkSession, warehouse: str, name: str) -> None:
    table_path = f"{warehouse}/tables/{name}"
    receipt = read_receipt(spark, warehouse, name)
    if not receipt:
        return
    current_version = get_current_version(spark, table_path)
    parts_to_keep, parts_to_merge = _plan_compaction(
        spark, list_version_parts(spark, current_version)
    )
    quarantine_to_keep, quarantine_to_merge = _plan_compaction(
        spark, quarantine_parts(spark, warehouse, name)
    )
    # A delete leaves the receipt in an older version. Republish it so it does not block cleanup.
    if not (
        parts_to_merge or quarantine_to_merge
    ) and current_version == get_current_version(spark, table_path, RECEIPT):
        return

    if quarantine_to_merge:
        rejected_df = refused_rows(spark, name, quarantine_to_merge)
        quarantine_to_keep.append(
            publish_part(rejected_df, f"{warehouse}/quarantine/{name}")
        )
    receipt["quarantines"] = list(map(version_name, quarantine_to_keep))
    read_parquet = spark.read.schema(warehouse_ddl(name)).parquet
    if not parts_to_merge and read_parquet(current_version).isEmpty():
        parts_to_keep.remove(current_version)
    merged_df = (
        read_parquet(*parts_to_merge)
        if parts_to_merge
        else local_frame(spark, [], warehouse_ddl(name))
    )
    metadata = {RECEIPT: json.dumps(receipt), SAME_AS: revision(spark, warehouse, name)}
    append_to_parts(merged_df, table_path, parts_to_keep, metadata)


def _plan_compaction(
    spark: SparkSession, parts: list[str]
) -> tuple[list[str], list[str]]:
    """Return the parts to keep and the parts to merge. Counting rows reads only Parquet footers."""
    keep_count = count_parts_to_keep(
        map_concurrently(spark, lambda path: spark.read.parquet(path).count(), parts)
    )
    return parts[:keep_count], parts[keep_count:]
