"""Run NumPy over DataFrames in bounded-size chunks: per-batch maps, sums and tiled cogroups."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.vectors import from_matrix, to_matrix
from tablewright.runtime.frames import local_frame
from tablewright.runtime.sizing import num_blocks_for, task_slots

MAX_COLLECTED_NUMBERS = 16_000_000
TASKS_PER_SLOT = 4
MAX_BLOCK_TASKS = 100_000
PARTIAL_TOTALS_SCHEMA = "slice bigint, task bigint, total array<double>"


def append_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Append the columns that `compute` returns for each Arrow batch, declared in `columns_ddl`."""
    new_fields = StructType.fromDDL(columns_ddl)

    def append_to_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [*batch.columns, *compute(batch)]
                yield pa.record_batch(
                    columns, names=[*batch.schema.names, *new_fields.names]
                )

    return df.mapInArrow(append_to_batches, StructType([*df.schema, *new_fields]))


def sum_over_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that `compute` returns for each Arrow batch.

    Each task returns one partial sum. If the partials are too large to collect to the driver,
    executors first aggregate them by slice. Partials are summed in task order rather than
    arrival order, so timing does not affect floating-point rounding.
    """
    size = math.prod(shape)
    num_tasks = TASKS_PER_SLOT * task_slots(df.sparkSession)
    max_partials = MAX_COLLECTED_NUMBERS // size
    num_slices = num_blocks_for(num_tasks * size, MAX_COLLECTED_NUMBERS)
    slice_size = num_blocks_for(size, num_slices)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_slices * slice_size)
        for batch in batches:
            if batch.num_rows:
                total[:size] += compute(batch).ravel()
        task_ids = [TaskContext.get().partitionId()] * num_slices
        slice_totals = from_matrix(total.reshape(num_slices, slice_size))
        yield pa.record_batch(
            {"slice": range(num_slices), "task": task_ids, "total": slice_totals}
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = to_matrix(partials.sort_by("task")["total"]).sum(axis=0, keepdims=True)
        return pa.table(
            {"slice": partials["slice"][:1], "task": [0], "total": from_matrix(total)}
        )

    partials = df.coalesce(max(num_tasks, max_partials)).mapInArrow(
        sum_partition, PARTIAL_TOTALS_SCHEMA
    )
    if num_slices > 1:
        partials = partials.groupBy("slice").applyInArrow(
            merge_partials, PARTIAL_TOTALS_SCHEMA
        )
    collected = partials.toArrow().sort_by(
        [("task", "ascending"), ("slice", "ascending")]
    )
    totals = to_matrix(collected["total"]).reshape(-1, num_slices * slice_size)
    return totals.sum(axis=0)[:size].reshape(shape)


def group_by_block(df: DataFrame, block_column: str, num_blocks: int) -> GroupedData:
    """Group by a block id below `num_blocks`, assigning each block its own partition.

    Hash partitioning would cause skew, putting several large blocks in one task while others idle.
    """
    # Re-alias the columns to avoid ambiguity when both sides of a cogroup share the same source.
    aliased = df.toDF(*df.columns)
    return aliased.repartitionById(
        min(num_blocks, MAX_BLOCK_TASKS), block_column
    ).groupBy(block_column)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    block_counts: Mapping[int, tuple[int, int]],
    reduce_tile: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    group: str | None = None,
) -> DataFrame:
    """Apply `reduce_tile` to every tile, i.e. every pair of a `left` block and a `right` block.

    `block_counts` maps each value of the `group` column (or 0, if ungrouped) to the number of
    left and right blocks. Rows are assigned to blocks by hashing `id`. A task holds one block
    per side regardless of group size. `reduce_tile` should yield only a few rows per left row,
    never the full cross product.
    """
    tile_offsets = list(
        accumulate(
            (num_left * num_right for num_left, num_right in block_counts.values()),
            initial=0,
        )
    )
    grids = local_frame(
        left.sparkSession,
        [
            (group_id, *shape, offset)
            for (group_id, shape), offset in zip(block_counts.items(), tile_offsets)
        ],
        "_group int, _rows int, _columns int, _first int",
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_tile(df: DataFrame, row_sql: str, column_sql: str) -> GroupedData:
        if group:
            with_grid = df.join(F.broadcast(grids), F.col(group) == F.col("_group"))
        else:
            with_grid = df.withColumns(
                dict(zip(grids.columns, map(F.lit, (0, *block_counts[0], 0))))
            )
        replicated = with_grid.selectExpr(
            "*", f"{row_sql} AS _row", f"{column_sql} AS _column"
        )
        tiled = replicated.selectExpr(
            *df.columns, "int(_first + _row * _columns + _column) AS _tile"
        )
        return group_by_block(tiled, "_tile", max(tile_offsets[-1], 1))

    def process_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        batches = (
            reduce_tile(left_block, right_block) if left_block and right_block else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    left_tiles = group_by_tile(
        left, "pmod(xxhash64(id), _rows)", "explode(sequence(0, _columns - 1))"
    )
    right_tiles = group_by_tile(
        right, "explode(sequence(0, _rows - 1))", "pmod(xxhash64(id), _columns)"
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(process_tile, schema)
